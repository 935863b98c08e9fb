-- needs: fact_order_item
SELECT month(date_id) AS month, monthname(date_id) AS month_name,
       count(DISTINCT year(date_id)) AS n_years_with_sales, sum(price) AS total_revenue,
       round((sum(price) / count(DISTINCT year(date_id)) FILTER (price IS NOT NULL))::DECIMAL(28, 6),
             2) AS avg_revenue_per_year
FROM fact_order_item
WHERE date_id IS NOT NULL
GROUP BY ALL
