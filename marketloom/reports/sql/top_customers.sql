-- needs: customer_lines
SELECT customer_unique_id, sum(payment_value) AS total_spend, count(DISTINCT order_id) AS n_orders,
       dense_rank() OVER (ORDER BY total_spend DESC NULLS FIRST) AS spend_rank
FROM customer_lines
GROUP BY customer_unique_id
QUALIFY spend_rank <= 5
