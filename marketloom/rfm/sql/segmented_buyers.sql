-- needs: buyer_metrics, segment_grid
WITH ranked AS (
    SELECT *, count(recency) OVER () - 1 AS last_dated, count(*) OVER () - 1 AS last,
           row_number() OVER (ORDER BY recency DESC NULLS LAST, customer_unique_id) - 1 AS r,
           row_number() OVER (ORDER BY frequency, customer_unique_id) - 1 AS f,
           row_number() OVER (ORDER BY monetary, customer_unique_id) - 1 AS m
    FROM buyer_metrics
), scored AS (
    SELECT customer_unique_id, recency, frequency, monetary,
           if(recency IS NULL OR last_dated = 0, 3, greatest(1, ceil(5 * r / last_dated)))::INTEGER
               AS r_score,
           if(last = 0, 3, greatest(1, ceil(5 * f / last)))::INTEGER AS f_score,
           if(last = 0, 3, greatest(1, ceil(5 * m / last)))::INTEGER AS m_score
    FROM ranked
)
SELECT scored.*, segment FROM scored JOIN segment_grid ON cell = 10 * r_score + f_score
