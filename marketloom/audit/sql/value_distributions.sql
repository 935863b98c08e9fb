SELECT column_name, value, n,
       if(column_name = 'review_score', round_even(share, 1), round_even(share, 2)) AS pct
FROM (
    SELECT *, count(*) AS n,
           (100 * n / sum(n) OVER (PARTITION BY column_name))::DECIMAL(28, 10) AS share
    FROM (
        SELECT 'review_score' AS column_name, review_score::VARCHAR AS value FROM order_reviews
        UNION ALL SELECT 'order_status', order_status FROM market_orders
        UNION ALL SELECT 'payment_type', payment_type FROM order_payments
    )
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
