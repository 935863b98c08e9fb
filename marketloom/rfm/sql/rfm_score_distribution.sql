-- needs: segmented_buyers
SELECT metric, score, count(*) AS n_customers, min(v) AS min_value, max(v) AS max_value
FROM (
    SELECT unnest(['recency', 'frequency', 'monetary']) AS metric,
           unnest([r_score, f_score, m_score]) AS score,
           unnest([recency, frequency, monetary]::DECIMAL(18, 2)[]) AS v
    FROM segmented_buyers
)
GROUP BY ALL
