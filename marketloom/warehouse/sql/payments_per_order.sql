SELECT order_id, coalesce(sum(payment_value), 0) AS payment_value,
       any_value(payment_type ORDER BY of_type DESC, payment_type) AS payment_type,
       max(payment_installments) AS payment_installments
FROM (SELECT *, count(*) OVER (PARTITION BY order_id, payment_type) AS of_type FROM order_payments)
WHERE order_id IS NOT NULL
GROUP BY ALL
