-- needs: money_values
SELECT column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS p75, quantile_cont(v, 0.95) AS p95, max(v) AS max_value
FROM (SELECT column_name, amount::DOUBLE AS v FROM money_values)
GROUP BY ALL
