SELECT s.seller_state, c.customer_state, count(*) AS n_items,
       avg(CAST(f.freight_value AS DOUBLE)) AS avg_freight,
       avg(CASE WHEN f.price > 0 AND f.freight_value IS NOT NULL
                THEN CAST(f.freight_value AS DOUBLE) / CAST(f.price AS DOUBLE) END)
         AS avg_freight_ratio
FROM fact_sales f
JOIN dim_sellers s ON f.seller_id = s.seller_id
JOIN dim_customers c ON f.customer_id = c.customer_id
WHERE s.seller_state IS NOT NULL AND c.customer_state IS NOT NULL
GROUP BY 1, 2
