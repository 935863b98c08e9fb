SELECT customer_id, age, gender, item_purchased, category, purchase_amount_usd AS purchase_amount,
       coalesce(rating, if(category IS NULL, NULL, median(rating) OVER (PARTITION BY category)))
           AS review_rating,
       subscription_status, shipping_type, discount_applied, previous_purchases,
       frequency_of_purchases,
       CASE WHEN age <= q[1] THEN 'Young Adult' WHEN age <= q[2] THEN 'Adult'
            WHEN age <= q[3] THEN 'Middle-aged' WHEN age > q[3] THEN 'Senior' END AS age_group,
       CASE frequency_of_purchases
           WHEN 'Weekly' THEN 7 WHEN 'Fortnightly' THEN 14 WHEN 'Bi-Weekly' THEN 14
           WHEN 'Monthly' THEN 30 WHEN 'Quarterly' THEN 90 WHEN 'Every 3 Months' THEN 90
           WHEN 'Annually' THEN 365
       END AS purchase_frequency_days
FROM (SELECT *, if(isnan(review_rating), NULL, review_rating) AS rating,
             quantile_cont(age, [0.25, 0.5, 0.75]) OVER () AS q
      FROM shoppers)
