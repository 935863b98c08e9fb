-- needs: order_feature_values
SELECT a.feature AS col_a, b.feature AS col_b, nullif(corr(a.v, b.v), 'NaN') AS corr
FROM order_feature_values AS a
JOIN order_feature_values AS b ON a.order_id IS NOT DISTINCT FROM b.order_id
GROUP BY ALL
