-- needs: order_values
SELECT customer_state, count(*) AS n_orders,
       round(avg(order_value)::DECIMAL(28, 9), 2) AS mean_order_value,
       round(quantile_cont(order_value::DOUBLE, 0.5)::DECIMAL(28, 6), 2) AS median_order_value,
       round(quantile_cont(order_value::DOUBLE, 0.9)::DECIMAL(28, 6), 2) AS p90_order_value
FROM order_values
GROUP BY ALL
