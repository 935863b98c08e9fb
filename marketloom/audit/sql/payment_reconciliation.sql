SELECT *, payment_total - item_total AS discrepancy,
       if(item_total > 0, 100 * abs(discrepancy) / item_total, 0) AS discrepancy_pct,
       item_total > 0 AND 10 * abs(discrepancy) > item_total AS is_mismatch
FROM (SELECT order_id, coalesce(sum(price + freight_value), 0) AS item_total
      FROM order_items GROUP BY ALL)
JOIN (SELECT order_id, coalesce(sum(payment_value), 0) AS payment_total
      FROM order_payments GROUP BY ALL) USING (order_id)
