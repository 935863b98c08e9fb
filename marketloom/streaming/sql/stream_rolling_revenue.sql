SELECT d, count(*) AS n_payments, sum(payment_value) AS rolling_30d_revenue
FROM (
    SELECT order_purchase_timestamp::DATE + unnest(range(30))::INTEGER AS d, payment_value
    FROM order_payments JOIN market_orders USING (order_id)
)
WHERE d IS NOT NULL AND payment_value IS NOT NULL
GROUP BY ALL
