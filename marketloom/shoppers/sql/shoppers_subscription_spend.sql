SELECT subscription_status, count(customer_id) AS total_customers,
       round(avg(purchase_amount_usd)::DECIMAL(28, 10), 2) AS avg_spend,
       sum(purchase_amount_usd) AS total_revenue
FROM shoppers
GROUP BY ALL
