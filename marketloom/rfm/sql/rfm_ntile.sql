-- needs: customer_lines
SELECT customer_unique_id, latest - max(date_id) AS recency_days,
       count(DISTINCT order_id) AS frequency, sum(payment_value) AS monetary,
       ntile(5) OVER (ORDER BY recency_days DESC NULLS FIRST, customer_unique_id NULLS LAST) AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_unique_id NULLS LAST) AS f_score,
       ntile(5) OVER (ORDER BY monetary NULLS LAST, customer_unique_id NULLS LAST) AS m_score,
       (100 * r_score + 10 * f_score + m_score)::VARCHAR AS rfm_cell
FROM (SELECT *, (SELECT max(date_id) FROM fact_order_item) AS latest FROM customer_lines)
GROUP BY customer_unique_id, latest
