-- needs: raw_cells
SELECT *, if(nulls > 0, row_number() OVER (PARTITION BY nulls > 0
                                           ORDER BY null_pct DESC, table_name, column_name),
             NULL) AS null_rank
FROM (
    SELECT table_name, column_name,
           CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type) END AS dtype,
           count(cell[1]) AS non_null, count(cell) - non_null AS nulls,
           round_even((100 * nulls / greatest(count(cell), 1))::DECIMAL(28, 10), 2) AS null_pct,
           count(DISTINCT cell[1]) AS n_unique
    FROM information_schema.columns LEFT JOIN raw_cells USING (table_name, column_name)
    WHERE table_name IN ('customers', 'market_orders', 'order_items', 'order_payments',
                         'order_reviews', 'products', 'sellers', 'geolocation', 'category_translation')
    GROUP BY table_name, column_name, data_type
)
