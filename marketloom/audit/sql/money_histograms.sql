-- needs: money_values
WITH points AS (
    SELECT column_name AS series, amount::DOUBLE AS v FROM money_values WHERE amount IS NOT NULL
    UNION ALL
    SELECT 'log_payment_value', log10(payment_value) FROM order_payments WHERE payment_value > 0
), ranges AS (
    SELECT series, if(min(v) = max(v), 0.5, 0) AS margin, min(v) - margin AS low,
           (max(v) + margin - low) / 60 AS width
    FROM points
    GROUP BY series
), placed AS (
    SELECT series, least(floor(round((v - low) / width, 9)) + 1, 60) AS bin, v
    FROM points JOIN ranges USING (series)
)
SELECT series, bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high, count(v) AS n
FROM (SELECT *, unnest(generate_series(1, 60)) AS bin FROM ranges)
LEFT JOIN placed USING (series, bin)
GROUP BY ALL
