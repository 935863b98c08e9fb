-- needs: customer_lines
SELECT customer_state, sum(price) AS total_revenue, count(DISTINCT order_id) AS n_orders,
       count(DISTINCT customer_unique_id) AS n_customers
FROM customer_lines
GROUP BY ALL
