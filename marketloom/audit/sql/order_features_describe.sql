-- needs: order_feature_values
SELECT feature, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM order_feature_values
GROUP BY ALL
