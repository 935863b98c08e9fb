-- needs: buyer_metrics
WITH points AS (
    SELECT 'recency' AS metric, 50 AS bins, recency::DOUBLE AS v
    FROM buyer_metrics WHERE recency IS NOT NULL
    UNION ALL SELECT 'frequency', 10, least(frequency, 10) FROM buyer_metrics
    UNION ALL
    SELECT 'monetary', 50, least(monetary::DOUBLE, quantile_cont(monetary::DOUBLE, 0.99) OVER ())
    FROM buyer_metrics
), ranges AS (
    SELECT metric, bins, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low,
           (max(v) + margin - low) / bins AS width
    FROM points
    GROUP BY metric, bins
), placed AS (
    SELECT metric, least(floor(round((v - low) / width, 9)) + 1, bins) AS bin, v
    FROM points JOIN ranges USING (metric, bins)
)
SELECT metric, bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high,
       count(v) AS n_customers
FROM (SELECT *, unnest(generate_series(1, bins)) AS bin FROM ranges)
LEFT JOIN placed USING (metric, bin)
GROUP BY ALL
