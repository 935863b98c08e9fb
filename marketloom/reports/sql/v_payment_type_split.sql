-- needs: fact_order_item
SELECT payment_type, sum(payment_value) AS revenue,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(28, 10), 2) AS pct_of_total
FROM fact_order_item
WHERE payment_type IS NOT NULL
GROUP BY payment_type
