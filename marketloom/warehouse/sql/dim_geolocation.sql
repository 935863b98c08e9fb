SELECT geolocation_zip_code_prefix,
       avg(if(isnan(geolocation_lat), NULL, geolocation_lat)) AS geolocation_lat,
       avg(if(isnan(geolocation_lng), NULL, geolocation_lng)) AS geolocation_lng,
       any_value(geolocation_city ORDER BY in_city DESC, geolocation_city) AS geolocation_city,
       any_value(geolocation_state ORDER BY in_state DESC, geolocation_state) AS geolocation_state,
       count(*) AS n_points
FROM (
    SELECT *, count(*) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_city) AS in_city,
           count(*) OVER (PARTITION BY geolocation_zip_code_prefix, geolocation_state) AS in_state
    FROM geolocation
)
WHERE geolocation_zip_code_prefix IS NOT NULL
GROUP BY ALL
