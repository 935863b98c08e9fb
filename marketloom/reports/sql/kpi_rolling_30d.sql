-- needs: dim_date
SELECT date_id AS d,
       (SELECT sum(payment_value)
        FROM market_orders JOIN order_payments USING (order_id)
        WHERE order_purchase_timestamp::DATE BETWEEN date_id - 29 AND date_id) AS rolling_30d_revenue
FROM dim_date
