SELECT *
FROM (SELECT * FROM market_orders UNION ALL BY NAME SELECT * FROM order_updates)
QUALIFY row_number() OVER (PARTITION BY order_id
                           ORDER BY updated_at DESC NULLS LAST, update_id DESC) = 1
