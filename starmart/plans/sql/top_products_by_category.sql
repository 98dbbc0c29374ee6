WITH per_product AS (
  SELECT product_id, count(*) AS n_items, CAST(sum(price) AS DECIMAL(28,2)) AS revenue
  FROM fact_sales
  GROUP BY 1
),
ranked AS (
  SELECT p.category_name_english, pp.product_id, pp.n_items, pp.revenue,
         row_number() OVER (PARTITION BY p.category_name_english
                            ORDER BY pp.n_items DESC, pp.revenue DESC NULLS LAST,
                                     pp.product_id ASC) AS rank
  FROM per_product pp
  JOIN dim_products p ON pp.product_id = p.product_id
)
SELECT category_name_english, CAST(rank AS INTEGER) AS rank, product_id, n_items, revenue
FROM ranked
WHERE rank <= 10
