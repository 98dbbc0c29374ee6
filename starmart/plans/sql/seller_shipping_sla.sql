SELECT i.seller_id, count(*) AS n_items, count(o.delivered_to_carrier_at) AS n_handed_over,
       count(*) FILTER (WHERE o.delivered_to_carrier_at > i.shipping_limit_date) AS n_late_handover,
       CASE WHEN count(o.delivered_to_carrier_at) > 0
            THEN CAST(count(*) FILTER (WHERE o.delivered_to_carrier_at > i.shipping_limit_date)
                      AS DOUBLE) / count(o.delivered_to_carrier_at) END AS late_share
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id
GROUP BY 1
