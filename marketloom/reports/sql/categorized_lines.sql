-- needs: fact_order_item, dim_product
SELECT fact_order_item.*, product_category_name_english AS category
FROM fact_order_item JOIN dim_product USING (product_id)
