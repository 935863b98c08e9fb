-- needs: categorized_lines
SELECT category, sum(price) AS total_revenue,
       round(avg(price)::DECIMAL(28, 9), 2) AS avg_item_price, count(*) AS items_sold
FROM categorized_lines
GROUP BY ALL
ORDER BY total_revenue DESC NULLS FIRST, category
LIMIT 10
