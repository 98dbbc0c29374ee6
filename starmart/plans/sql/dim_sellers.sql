SELECT seller_id, zip_code_prefix, seller_city, seller_state
FROM stg_sellers
