-- needs: fact_order_item
SELECT review_score, count(*) AS n_items,
       round(avg(payment_installments)::DECIMAL(28, 10), 2) AS avg_installments,
       round(avg(payment_value)::DECIMAL(28, 9), 2) AS avg_payment_value
FROM fact_order_item
WHERE review_score IS NOT NULL
GROUP BY ALL
