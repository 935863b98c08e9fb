SELECT shipping_type, round(avg(purchase_amount_usd)::DECIMAL(28, 10), 2) AS avg_purchase_amount
FROM shoppers
WHERE shipping_type IN ('Standard', 'Express')
GROUP BY ALL
