-- needs: fact_order_item
SELECT year(date_id) AS year, month(date_id) AS month, sum(price) AS revenue,
       sum(revenue) OVER (in_time ROWS 2 PRECEDING) AS running_3mo_total,
       lag(revenue) OVER in_time AS prev_month_revenue,
       round((100 * (revenue / nullif(prev_month_revenue, 0) - 1))::DECIMAL(28, 9), 2)
           AS mom_growth_pct
FROM fact_order_item
WHERE date_id IS NOT NULL
GROUP BY year, month
WINDOW in_time AS (ORDER BY year, month)
