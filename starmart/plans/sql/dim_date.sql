SELECT date_day,
       CAST(year(date_day) AS INTEGER) AS year,
       CAST(month(date_day) AS INTEGER) AS month,
       CAST(day(date_day) AS INTEGER) AS day_of_month,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       CAST(quarter(date_day) AS INTEGER) AS quarter,
       rpad(dayname(date_day), 9, ' ') AS day_name,
       rpad(monthname(date_day), 9, ' ') AS month_name,
       dayofweek(date_day) IN (0, 6) AS is_weekend
FROM (
  SELECT CAST(purchased_at AS DATE) AS date_day FROM stg_orders
  UNION
  SELECT CAST(delivered_to_customer_at AS DATE) FROM stg_orders
  UNION
  SELECT CAST(estimated_delivery_at AS DATE) FROM stg_orders
) d
WHERE date_day IS NOT NULL
