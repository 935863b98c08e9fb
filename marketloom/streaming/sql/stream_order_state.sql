SELECT order_id, * EXCLUDE order_id,
       count(DISTINCT update_id) OVER (PARTITION BY order_id) AS n_versions
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
