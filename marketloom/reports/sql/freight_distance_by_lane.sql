-- needs: customer_lines, dim_geolocation
WITH places AS (
    SELECT geolocation_zip_code_prefix AS zip,
           radians(geolocation_lat) AS lat, radians(geolocation_lng) AS lng,
           cos(lat) * cos(lng) AS x, cos(lat) * sin(lng) AS y, sin(lat) AS z
    FROM dim_geolocation
), shipped AS (
    SELECT seller_state, customer_state, freight_value,
           2 * 6371 * asin(sqrt((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 + (a.z - b.z) ^ 2) / 2) AS km
    FROM customer_lines
    JOIN sellers USING (seller_id)
    LEFT JOIN places AS a ON a.zip = seller_zip_code_prefix
    LEFT JOIN places AS b ON b.zip = customer_zip_code_prefix
)
SELECT seller_state, customer_state, count(*) AS n_items, count(km) AS n_located,
       avg(km) AS avg_distance_km, avg(freight_value) AS avg_freight
FROM shipped
GROUP BY ALL
