-- needs: segmented_buyers
SELECT r_score,
       coalesce(avg(monetary) FILTER (f_score = 1), 0) AS f1,
       coalesce(avg(monetary) FILTER (f_score = 2), 0) AS f2,
       coalesce(avg(monetary) FILTER (f_score = 3), 0) AS f3,
       coalesce(avg(monetary) FILTER (f_score = 4), 0) AS f4,
       coalesce(avg(monetary) FILTER (f_score = 5), 0) AS f5
FROM segmented_buyers
GROUP BY ALL
