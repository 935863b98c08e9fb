-- needs: categorized_lines
SELECT category, count(*) AS n_items,
       round(avg(delivered_customer_date - date_id)::DECIMAL(28, 10), 2) AS avg_delivery_days
FROM categorized_lines
WHERE order_status = 'delivered' AND delivered_customer_date IS NOT NULL
GROUP BY ALL
