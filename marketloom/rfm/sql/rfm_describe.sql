-- needs: buyer_metrics
SELECT metric, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([recency, frequency, monetary]::DOUBLE[]) AS v
    FROM (SELECT * FROM buyer_metrics UNION ALL BY NAME SELECT NULL AS recency)
)
GROUP BY ALL
