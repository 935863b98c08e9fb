SELECT if(previous_purchases = 1, 'New', if(previous_purchases BETWEEN 2 AND 10, 'Returning', 'Loyal'))
           AS customer_segment,
       count(*) AS n_customers
FROM shoppers
GROUP BY ALL
