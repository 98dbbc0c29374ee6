WITH main_payment AS (
  SELECT order_id, payment_type
  FROM (SELECT order_id, payment_type,
               row_number() OVER (PARTITION BY order_id
                                  ORDER BY payment_sequential, payment_type) AS rn
        FROM stg_payments) p
  WHERE rn = 1
),
delays AS (
  SELECT o.purchased_at, m.payment_type,
         (epoch(o.approved_at) - epoch(o.purchased_at)) / 3600.0 AS hours
  FROM stg_orders o
  LEFT JOIN main_payment m ON o.order_id = m.order_id
  WHERE o.purchased_at IS NOT NULL AND o.approved_at IS NOT NULL
)
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, payment_type,
       count(*) AS n_orders, avg(hours) AS avg_hours, max(hours) AS max_hours,
       count(*) FILTER (WHERE hours < 0) AS n_negative
FROM delays
GROUP BY 1, 2
