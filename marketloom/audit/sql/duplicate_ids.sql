SELECT order_id, count(*) AS n_rows, count(*) - 1 AS repeats
FROM order_reviews
GROUP BY order_id
HAVING n_rows > 1
