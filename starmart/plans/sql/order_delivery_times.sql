SELECT order_id, purchased_at, delivered_to_customer_at,
       (epoch(delivered_to_customer_at) - epoch(purchased_at)) / 86400.0 AS delivery_days,
       CAST(date_diff('day', CAST(estimated_delivery_at AS DATE),
                      CAST(delivered_to_customer_at AS DATE)) AS INTEGER) AS days_vs_estimate,
       date_diff('day', CAST(estimated_delivery_at AS DATE),
                 CAST(delivered_to_customer_at AS DATE)) > 0 AS is_late
FROM stg_orders
WHERE purchased_at IS NOT NULL AND delivered_to_customer_at IS NOT NULL
