SELECT 'stg_customers' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_customers) AS n_rows
UNION ALL
SELECT 'stg_orders' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_orders) AS n_rows
UNION ALL
SELECT 'stg_order_items' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_order_items) AS n_rows
UNION ALL
SELECT 'stg_payments' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_payments) AS n_rows
UNION ALL
SELECT 'stg_reviews' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_reviews) AS n_rows
UNION ALL
SELECT 'stg_products' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_products) AS n_rows
UNION ALL
SELECT 'stg_sellers' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_sellers) AS n_rows
UNION ALL
SELECT 'stg_geolocation' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_geolocation) AS n_rows
UNION ALL
SELECT 'stg_category_translation' AS model, 'staging' AS layer, 'view' AS kind, (SELECT count(*) FROM stg_category_translation) AS n_rows
UNION ALL
SELECT 'dim_customers' AS model, 'marts' AS layer, 'table' AS kind, (SELECT count(*) FROM dim_customers) AS n_rows
UNION ALL
SELECT 'dim_sellers' AS model, 'marts' AS layer, 'table' AS kind, (SELECT count(*) FROM dim_sellers) AS n_rows
UNION ALL
SELECT 'dim_products' AS model, 'marts' AS layer, 'table' AS kind, (SELECT count(*) FROM dim_products) AS n_rows
UNION ALL
SELECT 'dim_date' AS model, 'marts' AS layer, 'table' AS kind, (SELECT count(*) FROM dim_date) AS n_rows
UNION ALL
SELECT 'fact_sales' AS model, 'marts' AS layer, 'table' AS kind, (SELECT count(*) FROM fact_sales) AS n_rows
