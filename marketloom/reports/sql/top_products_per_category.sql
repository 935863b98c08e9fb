-- needs: categorized_lines
SELECT category, product_id, sum(price) AS revenue,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS FIRST, product_id)
           AS product_rank
FROM categorized_lines
GROUP BY category, product_id
QUALIFY product_rank <= 3
