-- needs: categorized_lines
SELECT ['msc', 'ms', 'mc', 'm', 'sc', 's', 'c', 'all']
           [grouping(month_start, customer_state, category) + 1] AS slice,
       month_start, customer_state, category, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT customer_unique_id) AS n_customers,
       sum(price) AS revenue
FROM (SELECT *, date_trunc('month', date_id)::DATE AS month_start FROM categorized_lines)
JOIN customers USING (customer_id)
WHERE date_id IS NOT NULL
GROUP BY CUBE (month_start, customer_state, category)
HAVING n_items > 0
