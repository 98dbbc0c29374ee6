SELECT p.product_id, p.category_name,
       coalesce(nullif(trim(t.category_name_english, ' '), ''),
                nullif(trim(p.category_name, ' '), ''),
                'Uncategorized') AS category_name_english,
       p.name_length, p.description_length, p.photos_quantity, p.weight_g,
       p.length_cm, p.height_cm, p.width_cm
FROM stg_products p
LEFT JOIN stg_category_translation t ON p.category_name = t.category_name
