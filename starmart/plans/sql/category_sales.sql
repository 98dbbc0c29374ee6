SELECT p.category_name_english, count(*) AS n_items, count(DISTINCT f.order_id) AS n_orders,
       CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.total_amount) AS DECIMAL(29,2)) AS total
FROM fact_sales f
LEFT JOIN dim_products p ON f.product_id = p.product_id
GROUP BY 1
