SELECT order_id, round_even(avg(review_score), 0)::INTEGER AS review_score
FROM order_reviews
WHERE order_id IS NOT NULL
GROUP BY ALL
