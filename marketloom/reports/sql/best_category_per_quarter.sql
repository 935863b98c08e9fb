-- needs: categorized_lines
SELECT year(date_id) AS year, quarter(date_id) AS quarter, category, sum(price) AS revenue
FROM categorized_lines
WHERE date_id IS NOT NULL
GROUP BY year, quarter, category
QUALIFY row_number() OVER (PARTITION BY year, quarter ORDER BY revenue DESC NULLS FIRST, category) = 1
