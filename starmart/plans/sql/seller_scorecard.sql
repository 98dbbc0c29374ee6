WITH served AS (SELECT DISTINCT seller_id, order_id FROM fact_sales),
sales AS (
  SELECT seller_id, count(DISTINCT order_id) AS n_orders,
         CAST(sum(price) AS DECIMAL(28,2)) AS revenue
  FROM fact_sales
  GROUP BY 1
),
reviewed AS (
  SELECT s.seller_id, count(*) AS n_reviews, avg(r.review_score) AS avg_review_score
  FROM served s
  JOIN review_rows r ON r.order_id = s.order_id
  GROUP BY 1
),
delivered AS (
  SELECT s.seller_id, count(*) AS n_delivered,
         avg(CASE WHEN d.is_late THEN 1.0 ELSE 0.0 END) AS late_share
  FROM served s
  JOIN order_delivery_times d ON d.order_id = s.order_id
  GROUP BY 1
)
SELECT sales.seller_id, sales.n_orders, sales.revenue, coalesce(reviewed.n_reviews, 0) AS n_reviews,
       reviewed.avg_review_score, coalesce(delivered.n_delivered, 0) AS n_delivered,
       delivered.late_share
FROM sales
LEFT JOIN reviewed ON reviewed.seller_id = sales.seller_id
LEFT JOIN delivered ON delivered.seller_id = sales.seller_id
