SELECT item_purchased,
       round(avg(if(discount_applied = 'Yes', 100, 0))::DECIMAL(28, 10), 2) AS discount_rate
FROM shoppers
GROUP BY ALL
ORDER BY discount_rate DESC, item_purchased NULLS LAST
LIMIT 5
