-- needs: segmented_buyers
SELECT segment, count(*) AS n_customers,
       round_even((100 * n_customers / people)::DECIMAL(28, 10), 1) AS pct_customers,
       sum(monetary) AS total_monetary,
       round_even((100 * total_monetary / nullif(spend, 0))::DECIMAL(28, 10), 1) AS pct_revenue,
       round_even(avg(recency)::DECIMAL(28, 10), 1) AS avg_recency,
       round_even(avg(frequency)::DECIMAL(28, 10), 2) AS avg_frequency
FROM (SELECT *, count(*) OVER () AS people, sum(monetary) OVER () AS spend FROM segmented_buyers)
GROUP BY segment, people, spend
