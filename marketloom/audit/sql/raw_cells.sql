SELECT * FROM (
    (UNPIVOT (SELECT 'customers' AS table_name, [COLUMNS(*)::VARCHAR] FROM customers)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'market_orders' AS table_name, [COLUMNS(*)::VARCHAR] FROM market_orders)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'order_items' AS table_name, [COLUMNS(*)::VARCHAR] FROM order_items)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'order_payments' AS table_name, [COLUMNS(*)::VARCHAR] FROM order_payments)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'order_reviews' AS table_name, [COLUMNS(*)::VARCHAR] FROM order_reviews)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'products' AS table_name, [COLUMNS('_(id|name|lenght|qty)$')::VARCHAR],
                     [if(isnan(COLUMNS('_(g|cm)$')), NULL, COLUMNS('_(g|cm)$') + 0)::VARCHAR]
              FROM products)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'sellers' AS table_name, [COLUMNS(*)::VARCHAR] FROM sellers)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'geolocation' AS table_name, [COLUMNS('_(prefix|city|state)$')],
                     [if(isnan(COLUMNS('_(lat|lng)$')), NULL, COLUMNS('_(lat|lng)$') + 0)::VARCHAR]
              FROM geolocation)
     ON COLUMNS(* EXCLUDE table_name))
    UNION ALL
    (UNPIVOT (SELECT 'category_translation' AS table_name, [COLUMNS(*)] FROM category_translation)
     ON COLUMNS(* EXCLUDE table_name))
) AS cells(table_name, column_name, cell)
