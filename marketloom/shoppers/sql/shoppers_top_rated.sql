-- needs: prepared_shoppers
SELECT item_purchased, round(mean, 2) AS avg_rating
FROM (SELECT item_purchased, fsum(review_rating) / count(review_rating) AS quotient,
             quotient::DECIMAL(28, 12) AS mean
      FROM prepared_shoppers
      GROUP BY item_purchased)
ORDER BY mean DESC NULLS FIRST, item_purchased NULLS LAST
LIMIT 5
