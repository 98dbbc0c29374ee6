SELECT * FROM stg_order_items WHERE freight_value IS NULL
