SELECT count(*) AS delivered_orders,
       round(avg(if(arrived <= promised, 100, 0))::DECIMAL(28, 10), 2) AS on_time_rate,
       round(avg(arrived - bought)::DECIMAL(28, 10), 2) AS avg_delivery_days,
       sum(if(arrived > promised, 1, 0)) AS late_orders_count
FROM (
    SELECT order_purchase_timestamp::DATE AS bought, order_delivered_customer_date::DATE AS arrived,
           order_estimated_delivery_date::DATE AS promised
    FROM market_orders SEMI JOIN order_items USING (order_id)
    WHERE order_status = 'delivered' AND arrived IS NOT NULL
)
