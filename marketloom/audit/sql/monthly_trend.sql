SELECT *, row_number() OVER (ORDER BY n_orders DESC, purchase_month) = 1 AS is_peak
FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
           count(DISTINCT order_id) AS n_orders, coalesce(sum(payment_value), 0) AS revenue
    FROM market_orders LEFT JOIN order_payments USING (order_id)
    WHERE purchase_month IS NOT NULL
    GROUP BY purchase_month
    QUALIFY purchase_month > min(purchase_month) OVER ()
        AND purchase_month < max(purchase_month) OVER ()
)
