-- needs: customer_lines
SELECT customer_state, order_id, sum(price) AS order_value FROM customer_lines GROUP BY ALL
