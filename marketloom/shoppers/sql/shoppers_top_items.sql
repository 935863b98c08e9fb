SELECT row_number() OVER (PARTITION BY category
                          ORDER BY total_orders DESC, item_purchased NULLS LAST) AS item_rank, *
FROM (SELECT category, item_purchased, count(customer_id) AS total_orders FROM shoppers GROUP BY ALL)
QUALIFY item_rank <= 3
