SELECT date_trunc('month', order_purchase_timestamp)::DATE AS month, sum(payment_value) AS revenue,
       round((100 * (revenue / nullif(lag(revenue) OVER (ORDER BY month NULLS LAST), 0) - 1))
             ::DECIMAL(28, 9), 2) AS mom_growth_pct
FROM market_orders JOIN order_payments USING (order_id)
GROUP BY month
