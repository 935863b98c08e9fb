SELECT customer_id, purchase_amount_usd AS purchase_amount
FROM shoppers
QUALIFY discount_applied = 'Yes'
    AND purchase_amount::DECIMAL(28, 2) * count(purchase_amount) OVER ()
        >= sum(purchase_amount) OVER ()
