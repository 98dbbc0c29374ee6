SELECT f.seller_id, s.seller_state, count(*) AS n_items, count(DISTINCT f.order_id) AS n_orders,
       CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue,
       CAST(sum(f.freight_value) AS DECIMAL(28,2)) AS freight,
       min(f.purchased_date) AS first_sale_date, max(f.purchased_date) AS last_sale_date
FROM fact_sales f
LEFT JOIN dim_sellers s ON f.seller_id = s.seller_id
GROUP BY f.seller_id, s.seller_state
