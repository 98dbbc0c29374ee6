WITH order_total AS (
  SELECT order_id, sum(total_amount) AS order_total FROM fact_sales GROUP BY 1
),
per_person AS (
  SELECT po.customer_unique_id, max(CAST(po.purchased_at AS DATE)) AS last_date,
         count(DISTINCT po.order_id) AS frequency,
         CAST(coalesce(sum(ot.order_total), 0) AS DECIMAL(29,2)) AS monetary
  FROM persons_orders po
  LEFT JOIN order_total ot ON po.order_id = ot.order_id
  WHERE po.purchased_at IS NOT NULL
  GROUP BY 1
),
measured AS (
  SELECT customer_unique_id, frequency, monetary,
         CAST(date_diff('day', last_date, (SELECT max(last_date) FROM per_person)) AS INTEGER)
           AS recency_days,
         count(*) OVER () AS n
  FROM per_person
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) - 1)
                      / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency, customer_unique_id) - 1)
                      / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary, customer_unique_id) - 1)
                      / n) AS INTEGER) AS m_score
FROM measured
