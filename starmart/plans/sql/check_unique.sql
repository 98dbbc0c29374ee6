SELECT CAST(review_id AS VARCHAR) AS value, count(*) AS n_records
FROM order_reviews
WHERE review_id IS NOT NULL
GROUP BY review_id
HAVING count(*) > 1
