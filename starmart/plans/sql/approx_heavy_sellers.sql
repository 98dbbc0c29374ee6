SELECT seller_id, count(*) AS n_items_est
FROM order_items
WHERE seller_id IS NOT NULL
GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM order_items)
