SELECT DISTINCT * FROM order_reviews
