SELECT customer_id, customer_unique_id, zip_code_prefix, customer_city, customer_state
FROM stg_customers
