SELECT (SELECT sum(payment_value) FROM order_payments) AS total_revenue,
       (SELECT count(*) FROM market_orders) AS total_orders,
       (SELECT sum(payment_value) / count(DISTINCT order_id)
        FROM order_payments SEMI JOIN market_orders USING (order_id)) AS aov,
       (SELECT count(DISTINCT customer_unique_id) FROM customers) AS active_customers,
       (SELECT avg(if(n > 1, 100, 0))
        FROM (SELECT count(*) AS n FROM market_orders JOIN customers USING (customer_id)
              GROUP BY customer_unique_id)) AS repeat_rate_pct
