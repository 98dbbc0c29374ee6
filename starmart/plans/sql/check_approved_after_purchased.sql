SELECT order_id, purchased_at, approved_at
FROM stg_orders
WHERE purchased_at IS NOT NULL AND approved_at IS NOT NULL AND approved_at < purchased_at
