-- needs: prepared_shoppers
SELECT age_group, sum(purchase_amount) AS total_revenue FROM prepared_shoppers GROUP BY ALL
