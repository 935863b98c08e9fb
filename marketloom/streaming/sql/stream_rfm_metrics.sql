-- needs: delivered_purchases
SELECT customer_unique_id, max(bought) AS last_purchase_date, count(*) AS frequency,
       sum(paid) AS monetary
FROM delivered_purchases
GROUP BY ALL
