-- needs: fact_order_item, dim_product
SELECT category, count(*) AS n_items, sum(coalesce(payment_value, 0) * share) AS paid_revenue,
       100 * paid_revenue / nullif(sum(paid_revenue) OVER (), 0) AS mix_pct
FROM (
    SELECT coalesce(product_category_name_english, 'unknown') AS category, payment_value,
           coalesce(price, 0) + coalesce(freight_value, 0) AS cost,
           if(sum(cost) OVER basket > 0, cost / sum(cost) OVER basket, 1 / count(*) OVER basket)
               AS share
    FROM fact_order_item LEFT JOIN dim_product USING (product_id)
    WINDOW basket AS (PARTITION BY order_id)
)
GROUP BY category
