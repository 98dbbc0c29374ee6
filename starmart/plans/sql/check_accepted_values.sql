SELECT CAST(order_status AS VARCHAR) AS value, count(*) AS n_records
FROM stg_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'processing',
                           'invoiced', 'created', 'approved')
GROUP BY order_status
