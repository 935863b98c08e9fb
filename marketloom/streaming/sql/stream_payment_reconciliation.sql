SELECT *, CASE WHEN item_total IS NULL THEN 'awaiting_items'
               WHEN payment_total IS NULL THEN 'awaiting_payment'
               WHEN item_total > 0 AND 10 * abs(payment_total - item_total) > item_total THEN 'mismatch'
               ELSE 'ok' END AS status
FROM (SELECT order_id, coalesce(sum(price + freight_value), 0) AS item_total
      FROM order_items GROUP BY ALL)
FULL JOIN (SELECT order_id, coalesce(sum(payment_value), 0) AS payment_total
           FROM order_payments GROUP BY ALL) USING (order_id)
WHERE order_id IS NOT NULL
