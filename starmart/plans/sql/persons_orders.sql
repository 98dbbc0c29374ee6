SELECT o.order_id, o.customer_id, o.purchased_at, c.customer_unique_id
FROM stg_orders o
JOIN dim_customers c ON o.customer_id = c.customer_id
