-- needs: delivered_purchases
SELECT customer_unique_id, max(max(bought)) OVER () - max(bought) AS recency,
       count(*) AS frequency, sum(paid) AS monetary
FROM delivered_purchases
GROUP BY customer_unique_id
