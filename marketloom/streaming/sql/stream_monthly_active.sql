SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, count(*) AS n_orders,
       count(DISTINCT customer_unique_id) AS mac
FROM market_orders JOIN customers USING (customer_id)
WHERE month IS NOT NULL
GROUP BY ALL
