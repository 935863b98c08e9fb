SELECT subscription_status, count(customer_id) AS repeat_buyers
FROM shoppers
WHERE previous_purchases > 5
GROUP BY ALL
