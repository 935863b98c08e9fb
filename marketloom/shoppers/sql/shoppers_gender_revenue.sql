SELECT gender, sum(purchase_amount_usd) AS revenue FROM shoppers GROUP BY ALL
