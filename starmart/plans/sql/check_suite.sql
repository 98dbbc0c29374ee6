SELECT model, test, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
SELECT 'stg_customers' AS model, 'unique' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'stg_customers' AS model, 'not_null' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'unique' AS test, 'order_id' AS column_name,
       (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'not_null' AS test, 'order_id' AS column_name,
       (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'not_null' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'accepted_values' AS test, 'order_status' AS column_name,
       (SELECT count(DISTINCT order_status) FROM stg_orders WHERE order_status IS NOT NULL AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'processing', 'invoiced', 'created', 'approved')) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'unique' AS test, 'product_id' AS column_name,
       (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'not_null' AS test, 'product_id' AS column_name,
       (SELECT count(*) FROM stg_products WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'expression_is_true' AS test, 'weight_g' AS column_name,
       (SELECT count(*) FROM stg_products WHERE NOT (weight_g >= 0)) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'expression_is_true' AS test, 'length_cm' AS column_name,
       (SELECT count(*) FROM stg_products WHERE NOT (length_cm > 0)) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'expression_is_true' AS test, 'height_cm' AS column_name,
       (SELECT count(*) FROM stg_products WHERE NOT (height_cm > 0)) AS failures
UNION ALL
SELECT 'stg_products' AS model, 'expression_is_true' AS test, 'width_cm' AS column_name,
       (SELECT count(*) FROM stg_products WHERE NOT (width_cm > 0)) AS failures
UNION ALL
SELECT 'stg_sellers' AS model, 'unique' AS test, 'seller_id' AS column_name,
       (SELECT count(*) FROM (SELECT seller_id FROM stg_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'stg_sellers' AS model, 'not_null' AS test, 'seller_id' AS column_name,
       (SELECT count(*) FROM stg_sellers WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'unique_combination' AS test, 'order_id,order_item_id' AS column_name,
       (SELECT count(*) FROM (SELECT order_id,order_item_id FROM stg_order_items GROUP BY order_id,order_item_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test, 'order_id' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test, 'order_item_id' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE order_item_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test, 'product_id' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test, 'seller_id' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test, 'price' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE price IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'not_null' AS test, 'freight_value' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE freight_value IS NULL) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'expression_is_true' AS test, 'price' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE NOT (price >= 0)) AS failures
UNION ALL
SELECT 'stg_order_items' AS model, 'expression_is_true' AS test, 'freight_value' AS column_name,
       (SELECT count(*) FROM stg_order_items WHERE NOT (freight_value >= 0)) AS failures
UNION ALL
SELECT 'stg_payments' AS model, 'unique_combination' AS test, 'order_id,payment_sequential' AS column_name,
       (SELECT count(*) FROM (SELECT order_id,payment_sequential FROM stg_payments GROUP BY order_id,payment_sequential HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'stg_payments' AS model, 'not_null' AS test, 'order_id' AS column_name,
       (SELECT count(*) FROM stg_payments WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_payments' AS model, 'not_null' AS test, 'payment_sequential' AS column_name,
       (SELECT count(*) FROM stg_payments WHERE payment_sequential IS NULL) AS failures
UNION ALL
SELECT 'stg_payments' AS model, 'not_null' AS test, 'payment_value' AS column_name,
       (SELECT count(*) FROM stg_payments WHERE payment_value IS NULL) AS failures
UNION ALL
SELECT 'stg_payments' AS model, 'accepted_values' AS test, 'payment_type' AS column_name,
       (SELECT count(DISTINCT payment_type) FROM stg_payments WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS failures
UNION ALL
SELECT 'stg_payments' AS model, 'expression_is_true' AS test, 'payment_installments' AS column_name,
       (SELECT count(*) FROM stg_payments WHERE NOT (payment_installments >= 0)) AS failures
UNION ALL
SELECT 'stg_payments' AS model, 'expression_is_true' AS test, 'payment_value' AS column_name,
       (SELECT count(*) FROM stg_payments WHERE NOT (payment_value >= 0)) AS failures
UNION ALL
SELECT 'stg_reviews' AS model, 'not_null' AS test, 'review_id' AS column_name,
       (SELECT count(*) FROM stg_reviews WHERE review_id IS NULL) AS failures
UNION ALL
SELECT 'stg_reviews' AS model, 'not_null' AS test, 'order_id' AS column_name,
       (SELECT count(*) FROM stg_reviews WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'stg_reviews' AS model, 'accepted_values' AS test, 'review_score' AS column_name,
       (SELECT count(DISTINCT review_score) FROM stg_reviews WHERE review_score IS NOT NULL AND review_score NOT IN (1, 2, 3, 4, 5)) AS failures
UNION ALL
SELECT 'stg_geolocation' AS model, 'not_null' AS test, 'zip_code_prefix' AS column_name,
       (SELECT count(*) FROM stg_geolocation WHERE zip_code_prefix IS NULL) AS failures
UNION ALL
SELECT 'stg_category_translation' AS model, 'not_null' AS test, 'category_name' AS column_name,
       (SELECT count(*) FROM stg_category_translation WHERE category_name IS NULL) AS failures
UNION ALL
SELECT 'stg_category_translation' AS model, 'unique' AS test, 'category_name' AS column_name,
       (SELECT count(*) FROM (SELECT category_name FROM stg_category_translation WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'unique' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'dim_customers' AS model, 'not_null' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM dim_customers WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'unique' AS test, 'product_id' AS column_name,
       (SELECT count(*) FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'dim_products' AS model, 'not_null' AS test, 'product_id' AS column_name,
       (SELECT count(*) FROM dim_products WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'dim_sellers' AS model, 'unique' AS test, 'seller_id' AS column_name,
       (SELECT count(*) FROM (SELECT seller_id FROM dim_sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'dim_sellers' AS model, 'not_null' AS test, 'seller_id' AS column_name,
       (SELECT count(*) FROM dim_sellers WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'unique' AS test, 'sales_key' AS column_name,
       (SELECT count(*) FROM (SELECT sales_key FROM fact_sales WHERE sales_key IS NOT NULL GROUP BY sales_key HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'sales_key' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE sales_key IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'order_id' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE order_id IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE customer_id IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'product_id' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE product_id IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'seller_id' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE seller_id IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'purchased_date' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE purchased_date IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'order_item_id' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE order_item_id IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'price' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE price IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'freight_value' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE freight_value IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'not_null' AS test, 'total_amount' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE total_amount IS NULL) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'relationships' AS test, 'customer_id' AS column_name,
       (SELECT count(*) FROM fact_sales c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customers p WHERE p.customer_id = c.customer_id)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'relationships' AS test, 'product_id' AS column_name,
       (SELECT count(*) FROM fact_sales c WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = c.product_id)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'relationships' AS test, 'seller_id' AS column_name,
       (SELECT count(*) FROM fact_sales c WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_sellers p WHERE p.seller_id = c.seller_id)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'relationships' AS test, 'purchased_date' AS column_name,
       (SELECT count(*) FROM fact_sales c WHERE c.purchased_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_day = c.purchased_date)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'relationships' AS test, 'delivered_date' AS column_name,
       (SELECT count(*) FROM fact_sales c WHERE c.delivered_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_day = c.delivered_date)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'relationships' AS test, 'estimated_delivery_date' AS column_name,
       (SELECT count(*) FROM fact_sales c WHERE c.estimated_delivery_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date p WHERE p.date_day = c.estimated_delivery_date)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'expression_is_true' AS test, 'price' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE NOT (price >= 0)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'expression_is_true' AS test, 'freight_value' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE NOT (freight_value >= 0)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'expression_is_true' AS test, 'total_amount' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE NOT (total_amount >= 0)) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS test, 'date_day' AS column_name,
       (SELECT count(*) FROM dim_date WHERE date_day IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS test, 'year' AS column_name,
       (SELECT count(*) FROM dim_date WHERE year IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS test, 'month' AS column_name,
       (SELECT count(*) FROM dim_date WHERE month IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS test, 'quarter' AS column_name,
       (SELECT count(*) FROM dim_date WHERE quarter IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS test, 'day_of_week' AS column_name,
       (SELECT count(*) FROM dim_date WHERE day_of_week IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS test, 'day_of_month' AS column_name,
       (SELECT count(*) FROM dim_date WHERE day_of_month IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'not_null' AS test, 'is_weekend' AS column_name,
       (SELECT count(*) FROM dim_date WHERE is_weekend IS NULL) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'unique' AS test, 'date_day' AS column_name,
       (SELECT count(*) FROM (SELECT date_day FROM dim_date WHERE date_day IS NOT NULL GROUP BY date_day HAVING count(*) > 1) g) AS failures
UNION ALL
SELECT 'dim_date' AS model, 'accepted_values' AS test, 'quarter' AS column_name,
       (SELECT count(DISTINCT quarter) FROM dim_date WHERE quarter IS NOT NULL AND quarter NOT IN (1, 2, 3, 4)) AS failures
UNION ALL
SELECT 'stg_orders' AS model, 'approved_after_purchased' AS test, '' AS column_name,
       (SELECT count(*) FROM stg_orders WHERE approved_at < purchased_at) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'total_amount' AS test, '' AS column_name,
       (SELECT count(*) FROM fact_sales WHERE round(total_amount, 2) <> round(price + freight_value, 2)) AS failures
UNION ALL
SELECT 'fact_sales' AS model, 'dates_covered' AS test, '' AS column_name,
       (SELECT count(*) FROM (SELECT purchased_date AS d FROM fact_sales UNION SELECT delivered_date FROM fact_sales UNION SELECT estimated_delivery_date FROM fact_sales) u WHERE d IS NOT NULL AND d NOT IN (SELECT date_day FROM dim_date)) AS failures
) checks
