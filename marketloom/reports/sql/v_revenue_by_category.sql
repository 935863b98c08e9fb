-- needs: categorized_lines
SELECT category, sum(payment_value) AS revenue,
       round((100 * revenue / nullif(sum(revenue) OVER (), 0))::DECIMAL(28, 10), 2) AS pct_of_total,
       count(DISTINCT order_id) AS order_count,
       round(avg(review_score)::DECIMAL(28, 10), 2) AS avg_review
FROM categorized_lines
GROUP BY category
