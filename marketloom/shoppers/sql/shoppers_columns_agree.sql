SELECT count(*) AS n_rows,
       count(*) FILTER ((discount_applied = promo_code_used) IS NOT TRUE) AS n_different,
       n_different = 0 AS all_equal
FROM shoppers
