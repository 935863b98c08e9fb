SELECT customer_state, count(*) AS n_customers,
       100 * count(*) / (SELECT count(*) FROM customers) AS pct_of_customers
FROM customers
WHERE customer_state IS NOT NULL
GROUP BY customer_state
ORDER BY n_customers DESC, customer_state
LIMIT 15
