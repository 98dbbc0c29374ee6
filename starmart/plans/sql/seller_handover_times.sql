WITH handed AS (
  SELECT order_id, (epoch(delivered_to_carrier_at) - epoch(purchased_at)) / 3600.0 AS hours
  FROM stg_orders
  WHERE delivered_to_carrier_at IS NOT NULL
),
pairs AS (
  SELECT DISTINCT i.seller_id, i.order_id FROM stg_order_items i
),
timed AS (
  SELECT p.seller_id, h.hours,
         row_number() OVER (PARTITION BY p.seller_id ORDER BY h.hours) AS k,
         count(*) OVER (PARTITION BY p.seller_id) AS n
  FROM pairs p
  JOIN handed h ON p.order_id = h.order_id
  WHERE h.hours IS NOT NULL
)
SELECT seller_id, count(*) AS n_orders,
       median(hours) AS median_hours,
       max(CASE WHEN k = greatest(1, CAST(ceil(0.9 * n) AS BIGINT)) THEN hours END) AS p90_hours,
       max(hours) AS max_hours
FROM timed
GROUP BY seller_id
