SELECT *
FROM (
    SELECT count(*) AS n_rows, count(DISTINCT geolocation_zip_code_prefix) AS n_zips,
           n_rows / nullif(n_zips, 0) AS mean_rows_per_zip
    FROM geolocation
) POSITIONAL JOIN (
    SELECT geolocation_zip_code_prefix AS densest_zip, count(*) AS max_rows_per_zip,
           min(if(isnan(geolocation_lat), NULL, geolocation_lat)) AS lat_min,
           max(if(isnan(geolocation_lat), NULL, geolocation_lat)) AS lat_max,
           min(if(isnan(geolocation_lng), NULL, geolocation_lng)) AS lng_min,
           max(if(isnan(geolocation_lng), NULL, geolocation_lng)) AS lng_max
    FROM geolocation
    WHERE densest_zip IS NOT NULL
    GROUP BY densest_zip
    ORDER BY max_rows_per_zip DESC, densest_zip
    LIMIT 1
)
