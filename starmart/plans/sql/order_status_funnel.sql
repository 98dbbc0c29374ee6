WITH with_items AS (SELECT DISTINCT order_id FROM fact_sales)
SELECT o.order_status, count(*) AS n_orders, count(o.approved_at) AS n_approved,
       count(o.delivered_to_carrier_at) AS n_to_carrier,
       count(o.delivered_to_customer_at) AS n_delivered, count(w.order_id) AS n_with_items,
       CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM stg_orders) AS share
FROM stg_orders o
LEFT JOIN with_items w ON o.order_id = w.order_id
GROUP BY 1
