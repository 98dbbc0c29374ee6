SELECT i.order_id || '-' || CAST(i.order_item_id AS VARCHAR) AS sales_key,
       i.order_id, o.customer_id, i.product_id, i.seller_id,
       CAST(o.purchased_at AS DATE) AS purchased_date,
       CAST(o.delivered_to_customer_at AS DATE) AS delivered_date,
       CAST(o.estimated_delivery_at AS DATE) AS estimated_delivery_date,
       i.order_item_id, o.order_status, o.purchased_at, o.delivered_to_customer_at,
       i.price, i.freight_value,
       CAST(i.price + i.freight_value AS DECIMAL(19,2)) AS total_amount
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id
