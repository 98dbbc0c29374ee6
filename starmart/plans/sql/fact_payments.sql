SELECT p.order_id || '-' || CAST(p.payment_sequential AS VARCHAR) AS payment_key,
       p.order_id, o.customer_id, CAST(o.purchased_at AS DATE) AS purchased_date,
       o.order_status, p.payment_sequential, p.payment_type, p.payment_installments,
       CAST(CAST(p.payment_value AS VARCHAR) AS DECIMAL(18,2)) AS payment_value
FROM stg_payments p
JOIN stg_orders o ON p.order_id = o.order_id
