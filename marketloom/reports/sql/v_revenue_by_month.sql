-- needs: fact_order_item
SELECT year(date_id) AS year, month(date_id) AS month,
       date_trunc('month', date_id)::DATE AS month_start,
       sum(payment_value) AS revenue, count(DISTINCT order_id) AS order_count,
       round((100 * (revenue / nullif(lag(revenue) OVER (ORDER BY month_start), 0) - 1))
             ::DECIMAL(28, 9), 2) AS mom_growth_pct
FROM fact_order_item
WHERE date_id IS NOT NULL
GROUP BY year, month, month_start
