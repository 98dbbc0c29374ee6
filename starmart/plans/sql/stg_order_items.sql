SELECT order_id, order_item_id, product_id, seller_id,
       CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
       CAST(CAST(price AS VARCHAR) AS DECIMAL(18,2)) AS price,
       CAST(CAST(freight_value AS VARCHAR) AS DECIMAL(18,2)) AS freight_value
FROM order_items
