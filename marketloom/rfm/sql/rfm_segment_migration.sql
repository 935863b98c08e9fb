-- needs: segmented_buyers
WITH ranked AS (
    SELECT customer_unique_id, count(*) OVER () - 1 AS last,
           row_number() OVER (ORDER BY max(bought), customer_unique_id) - 1 AS r,
           row_number() OVER (ORDER BY count(*), customer_unique_id) - 1 AS f
    FROM delivered_purchases
    WHERE bought <= (SELECT max(bought) - 180 FROM delivered_purchases)
    GROUP BY customer_unique_id
), earlier AS (
    SELECT customer_unique_id, segment
    FROM ranked
    JOIN segment_grid ON cell = if(
        last = 0, 33, 10 * greatest(1, ceil(5 * r / last)) + greatest(1, ceil(5 * f / last))
    )
)
SELECT coalesce(earlier.segment, 'New') AS segment_before, segmented_buyers.segment AS segment_now,
       count(*) AS n_customers, sum(monetary) AS monetary_now
FROM segmented_buyers LEFT JOIN earlier USING (customer_unique_id)
GROUP BY ALL
