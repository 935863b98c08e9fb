SELECT product_id, sum(price) AS revenue,
       round((100 * percent_rank() OVER by_revenue)::DECIMAL(28, 10), 2) AS percentile,
       ntile(10) OVER (ORDER BY revenue NULLS LAST, product_id NULLS LAST) AS decile
FROM order_items
GROUP BY product_id
WINDOW by_revenue AS (ORDER BY revenue NULLS LAST)
QUALIFY percent_rank() OVER by_revenue >= 0.9
