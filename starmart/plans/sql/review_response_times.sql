WITH timed AS (
  SELECT CAST(review_creation_date AS TIMESTAMP) AS created_at,
         CAST(review_answer_timestamp AS TIMESTAMP) AS answered_at
  FROM review_rows
)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, count(*) AS n_reviews,
       median((epoch(answered_at) - epoch(created_at)) / 3600.0) AS median_hours,
       max((epoch(answered_at) - epoch(created_at)) / 3600.0) AS max_hours
FROM timed
WHERE created_at IS NOT NULL AND answered_at IS NOT NULL
GROUP BY 1
