-- needs: delivery_anomalies
SELECT * EXCLUDE (anomaly_count, pct_of_delivered)
FROM delivery_anomalies
QUALIFY row_number() OVER (PARTITION BY anomaly ORDER BY order_id) <= 5
