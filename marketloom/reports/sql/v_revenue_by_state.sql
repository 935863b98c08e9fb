-- needs: customer_lines, dim_geolocation
SELECT customer_state, sum(payment_value) AS revenue, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_unique_id) AS customers,
       (SELECT avg(geolocation_lat) FROM dim_geolocation WHERE geolocation_state = customer_state)
           AS lat,
       (SELECT avg(geolocation_lng) FROM dim_geolocation WHERE geolocation_state = customer_state)
           AS lng
FROM customer_lines
GROUP BY customer_state
