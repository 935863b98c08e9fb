-- needs: delivered_purchases
SELECT customer_unique_id, DATE '2024-06-30' - max(bought) AS recency, count(*) AS frequency,
       sum(paid) AS monetary
FROM delivered_purchases
GROUP BY ALL
