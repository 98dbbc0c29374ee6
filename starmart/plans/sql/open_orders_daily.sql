WITH counted AS (
  SELECT CAST(purchased_at AS DATE) AS opened, CAST(estimated_delivery_at AS DATE) AS due,
         CAST(delivered_to_customer_at AS DATE) AS closed
  FROM stg_orders
  WHERE lower(order_status) NOT IN ('canceled', 'unavailable')
    AND NOT (lower(order_status) = 'delivered' AND delivered_to_customer_at IS NULL)
), days AS (
  SELECT CAST(unnest(generate_series(min(opened), max(opened), INTERVAL 1 DAY)) AS DATE) AS day FROM counted
)
SELECT day, count(opened) AS n_open, count(*) FILTER (WHERE due < day) AS n_overdue
FROM days LEFT JOIN counted ON opened <= day AND (closed IS NULL OR closed > day)
GROUP BY day
