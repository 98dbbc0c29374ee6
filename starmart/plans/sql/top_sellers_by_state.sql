WITH revenue AS (
  SELECT seller_id, CAST(sum(price) AS DECIMAL(28,2)) AS revenue FROM fact_sales GROUP BY 1
),
ranked AS (
  SELECT s.seller_state, r.seller_id, r.revenue,
         row_number() OVER (PARTITION BY s.seller_state
                            ORDER BY r.revenue DESC NULLS LAST, r.seller_id ASC) AS rank
  FROM revenue r
  JOIN dim_sellers s ON r.seller_id = s.seller_id
  WHERE s.seller_state IS NOT NULL
)
SELECT seller_state, CAST(rank AS INTEGER) AS rank, seller_id, revenue
FROM ranked
WHERE rank <= 10
