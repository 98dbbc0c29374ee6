SELECT c.customer_state, count(DISTINCT f.order_id) AS n_orders,
       count(DISTINCT c.customer_unique_id) AS n_persons,
       CAST(sum(f.total_amount) AS DECIMAL(29,2)) AS total,
       CAST(sum(f.total_amount) AS DOUBLE) / count(DISTINCT f.order_id) AS avg_order_total
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1
