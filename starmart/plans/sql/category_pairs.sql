WITH cats AS (
  SELECT DISTINCT f.order_id, p.category_name_english AS category
  FROM fact_sales f
  JOIN dim_products p ON f.product_id = p.product_id
)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS n_orders
FROM cats a
JOIN cats b ON a.order_id = b.order_id AND a.category < b.category
GROUP BY 1, 2
