-- needs: v_kpi_overview
SELECT total_orders, paid AS total_revenue, paid / total_orders AS aov, active_customers,
       avg_review_score
FROM v_kpi_overview,
     (SELECT sum(payment_value) AS paid FROM payments_per_order
      WHERE order_id IN (SELECT order_id FROM order_items))
