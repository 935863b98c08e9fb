SELECT review_comment_message IS NOT NULL AS has_comment, count(*) AS n_reviews,
       100 * count(*) / (SELECT count(*) FROM order_reviews) AS pct_of_reviews,
       round_even(avg(review_score)::DECIMAL(28, 10), 2) AS avg_review_score
FROM order_reviews
GROUP BY has_comment
