WITH cats AS (
  SELECT DISTINCT f.order_id, p.category_name_english
  FROM fact_sales f
  JOIN dim_products p ON f.product_id = p.product_id
),
pairs AS (
  SELECT r.review_score, c.category_name_english
  FROM review_rows r
  JOIN cats c ON r.order_id = c.order_id
  WHERE r.review_score IS NOT NULL
)
SELECT category_name_english, count(*) AS n_reviews, avg(review_score) AS avg_score,
       avg(CASE WHEN review_score <= 2 THEN 1.0 ELSE 0.0 END) AS share_low
FROM pairs
GROUP BY 1
