-- needs: order_features
SELECT order_id,
       unnest(['price', 'freight_value', 'product_weight_g', 'product_volume_l', 'payment_value',
               'payment_installments', 'review_score']) AS feature,
       unnest([price, freight_value, product_weight_g, product_volume_l, payment_value,
               payment_installments, review_score]::DOUBLE[]) AS v
FROM (SELECT * FROM order_features UNION ALL BY NAME SELECT NULL AS order_id)
