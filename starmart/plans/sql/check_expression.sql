SELECT * FROM stg_products WHERE NOT (length_cm > 0)
