-- needs: segmented_buyers
SELECT count(*) AS n_customers, count(DISTINCT segment) AS n_segments,
       coalesce(sum(monetary), 0) AS total_revenue,
       count(*) FILTER (slipping) AS at_risk_customers,
       coalesce(sum(monetary) FILTER (slipping), 0) AS at_risk_revenue,
       round_even((100 * at_risk_revenue / nullif(total_revenue, 0))::DECIMAL(28, 10), 1)
           AS at_risk_pct,
       count(*) FILTER (best) AS champions,
       round_even((100 * sum(if(best, monetary, 0)) / nullif(total_revenue, 0))::DECIMAL(28, 10), 1)
           AS champions_pct
FROM (SELECT *, segment IN ('At Risk', 'Can''t Lose Them') AS slipping, segment = 'Champions' AS best
      FROM segmented_buyers)
