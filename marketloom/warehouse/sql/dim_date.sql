SELECT date_id, day(date_id) AS day, month(date_id) AS month, quarter(date_id) AS quarter,
       year(date_id) AS year, dayname(date_id) AS day_of_week, isodow(date_id) > 5 AS is_weekend,
       monthname(date_id) AS month_name
FROM (
    SELECT unnest(generate_series(min(order_purchase_timestamp)::DATE,
                                  max(order_purchase_timestamp)::DATE,
                                  INTERVAL 1 DAY))::DATE AS date_id
    FROM market_orders
)
