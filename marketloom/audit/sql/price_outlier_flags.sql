SELECT order_id, order_item_id, price, low::DOUBLE AS lower_fence, high::DOUBLE AS upper_fence,
       coalesce(price < low OR price > high, false) AS is_outlier
FROM (
    SELECT *, q[1] - 1.5 * (q[2] - q[1]) AS low, q[2] + 1.5 * (q[2] - q[1]) AS high
    FROM (SELECT *, quantile_cont(price::DECIMAL(24, 6), [0.25, 0.75]) OVER () AS q FROM order_items)
)
