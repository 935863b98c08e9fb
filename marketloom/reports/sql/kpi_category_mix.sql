-- needs: categorized_lines
SELECT category, sum(price) AS revenue,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(28, 10), 2) AS mix_pct
FROM categorized_lines
GROUP BY category
