SELECT product_id,
       coalesce(product_category_name_english, 'unknown') AS product_category_name_english,
       product_name_lenght AS product_name_length,
       product_description_lenght AS product_description_length,
       product_photos_qty,
       if(isnan(COLUMNS('_(g|cm|cm3)$')), NULL, COLUMNS('_(g|cm|cm3)$'))
FROM (SELECT *, product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3
      FROM products)
LEFT JOIN category_translation USING (product_category_name)
