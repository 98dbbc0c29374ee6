WITH daily AS (
  SELECT purchased_date, CAST(sum(total_amount) AS DECIMAL(29,2)) AS daily_total
  FROM fact_sales
  GROUP BY 1
)
SELECT purchased_date, daily_total,
       CAST(sum(daily_total) OVER (ORDER BY purchased_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total,
       CAST(sum(daily_total) OVER (ORDER BY purchased_date
            RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS DECIMAL(38,2))
         AS trailing_7d_total
FROM daily
