SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, count(*) AS n_delivered,
       count(*) FILTER (WHERE is_late) AS n_late,
       CAST(count(*) FILTER (WHERE is_late) AS DOUBLE) / count(*) AS late_share,
       avg(delivery_days) AS avg_delivery_days
FROM order_delivery_times
GROUP BY 1
