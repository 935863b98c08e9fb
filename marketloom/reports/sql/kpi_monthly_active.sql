SELECT month, count(customer_unique_id) AS mac
FROM (
    SELECT DISTINCT date_trunc('month', order_purchase_timestamp)::DATE AS month, customer_unique_id
    FROM market_orders JOIN customers USING (customer_id)
)
GROUP BY ALL
