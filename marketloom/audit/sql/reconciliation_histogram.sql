-- needs: payment_reconciliation
WITH points AS (
    SELECT least(discrepancy_pct, 50) AS v, if(min(v) OVER () = max(v) OVER (), 0.5, 0) AS margin,
           min(v) OVER () - margin AS low, (max(v) OVER () + margin - low) / 60 AS width
    FROM payment_reconciliation
)
SELECT bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high, count(v) AS n_orders
FROM (SELECT *, unnest(generate_series(1, 60)) AS bin FROM (SELECT DISTINCT low, width FROM points))
LEFT JOIN (SELECT v, least(floor(round((v - low) / width, 9)) + 1, 60) AS bin FROM points)
    USING (bin)
GROUP BY ALL
