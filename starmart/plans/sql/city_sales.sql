SELECT c.customer_state, strip_accents(lower(trim(c.customer_city))) AS city_key,
       count(DISTINCT f.order_id) AS n_orders, CAST(sum(f.total_amount) AS DECIMAL(29,2)) AS total
FROM fact_sales f
JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2
