-- needs: fact_order_item
SELECT * FROM fact_order_item JOIN customers USING (customer_id)
