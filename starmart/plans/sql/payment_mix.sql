SELECT payment_type, count(*) AS n_payments, count(DISTINCT order_id) AS n_orders,
       sum(payment_value) AS total_value, avg(payment_installments) AS avg_installments
FROM stg_payments
GROUP BY 1
