WITH order_total AS (
  SELECT order_id, sum(total_amount) AS order_total FROM fact_sales GROUP BY 1
)
SELECT po.customer_unique_id, count(DISTINCT po.order_id) AS n_orders,
       min(po.purchased_at) AS first_purchase_at, max(po.purchased_at) AS last_purchase_at,
       CAST(sum(ot.order_total) AS DECIMAL(29,2)) AS total_spent
FROM persons_orders po
LEFT JOIN order_total ot ON po.order_id = ot.order_id
GROUP BY po.customer_unique_id
HAVING count(DISTINCT po.order_id) >= 2
