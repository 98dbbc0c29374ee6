WITH active AS (
  SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', purchased_at) AS DATE) AS month
  FROM persons_orders
  WHERE purchased_at IS NOT NULL
),
firsts AS (
  SELECT customer_unique_id, min(month) AS cohort_month FROM active GROUP BY 1
),
sized AS (
  SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY 1
)
SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, a.month) AS INTEGER) AS months_since,
       count(*) AS n_persons, s.cohort_size
FROM active a
JOIN firsts f ON a.customer_unique_id = f.customer_unique_id
JOIN sized s ON s.cohort_month = f.cohort_month
GROUP BY f.cohort_month, months_since, s.cohort_size
