WITH bounds AS (SELECT min(date_day) AS lo, max(date_day) AS hi FROM dim_date),
days AS (
  SELECT CAST(t.d AS DATE) AS date_day
  FROM bounds,
       range(CAST(bounds.lo AS TIMESTAMP), CAST(bounds.hi AS TIMESTAMP) + INTERVAL 1 DAY,
             INTERVAL 1 DAY) t(d)
)
SELECT days.date_day,
       CAST(year(days.date_day) AS INTEGER) AS year,
       CAST(month(days.date_day) AS INTEGER) AS month,
       CAST(day(days.date_day) AS INTEGER) AS day_of_month,
       CAST(dayofweek(days.date_day) AS INTEGER) AS day_of_week,
       CAST(quarter(days.date_day) AS INTEGER) AS quarter,
       rpad(dayname(days.date_day), 9, ' ') AS day_name,
       rpad(monthname(days.date_day), 9, ' ') AS month_name,
       dayofweek(days.date_day) IN (0, 6) AS is_weekend,
       dim_date.date_day IS NOT NULL AS has_orders
FROM days
LEFT JOIN dim_date ON days.date_day = dim_date.date_day
