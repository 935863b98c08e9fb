-- needs: buyer_metrics
SELECT frequency, count(*) AS n_customers,
       (SELECT avg(if(frequency = 1, 100, 0)) FROM buyer_metrics) AS one_time_pct
FROM buyer_metrics
GROUP BY frequency
ORDER BY n_customers DESC, frequency
LIMIT 10
