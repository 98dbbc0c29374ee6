SELECT CAST(date_trunc('month', purchased_date) AS DATE) AS month,
       count(DISTINCT order_id) AS n_orders, count(*) AS n_items,
       CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(freight_value) AS DECIMAL(28,2)) AS freight,
       CAST(sum(total_amount) AS DECIMAL(29,2)) AS total
FROM fact_sales
GROUP BY 1
