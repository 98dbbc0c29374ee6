WITH items AS (
  SELECT order_id, sum(coalesce(total_amount, 0)) AS items_total FROM fact_sales GROUP BY 1
),
paid AS (
  SELECT order_id, round(sum(payment_value), 2) AS payments_total FROM stg_payments GROUP BY 1
),
joined AS (
  SELECT coalesce(i.order_id, p.order_id) AS order_id,
         CAST(coalesce(i.items_total, 0) AS DOUBLE) AS items_total,
         coalesce(p.payments_total, 0) AS payments_total
  FROM items i
  FULL OUTER JOIN paid p ON i.order_id = p.order_id
)
SELECT order_id, round(items_total, 2) AS items_total, round(payments_total, 2) AS payments_total,
       round(payments_total - items_total, 2) AS difference
FROM joined
WHERE abs(round(payments_total * 100) - round(items_total * 100)) > 1
