-- needs: dim_product, payments_per_order
SELECT * EXCLUDE payment_type
FROM (
    SELECT order_id, coalesce(sum(price), 0) AS price,
           coalesce(sum(freight_value), 0) AS freight_value,
           coalesce(sum(product_weight_g), 0) AS product_weight_g,
           coalesce(sum(product_volume_cm3 / 1000), 0) AS product_volume_l
    FROM order_items LEFT JOIN dim_product USING (product_id)
    GROUP BY ALL
)
JOIN payments_per_order USING (order_id)
JOIN (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY ALL)
    USING (order_id)
