WITH monthly AS (
  SELECT seller_id, CAST(date_trunc('month', purchased_date) AS DATE) AS month,
         CAST(sum(price) AS DECIMAL(28,2)) AS revenue
  FROM fact_sales
  GROUP BY 1, 2
)
SELECT a.seller_id, a.month, a.revenue, b.revenue AS prev_revenue,
       CAST(a.revenue - b.revenue AS DECIMAL(29,2)) AS change
FROM monthly a
LEFT JOIN monthly b
  ON a.seller_id = b.seller_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
