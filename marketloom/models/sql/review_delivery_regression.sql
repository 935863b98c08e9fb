-- needs: reviewed_deliveries
SELECT customer_state, count(*) AS n_orders,
       if(count(DISTINCT delivery_days) > 1,
          covar_pop(score, delivery_days) / var_pop(delivery_days), NULL) AS slope,
       avg(score) - slope * avg(delivery_days) AS intercept,
       if(count(DISTINCT score) > 1, slope ^ 2 * var_pop(delivery_days) / var_pop(score), NULL)
           AS r_squared
FROM reviewed_deliveries
WHERE score IS NOT NULL
GROUP BY customer_state
