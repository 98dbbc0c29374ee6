SELECT order_id, order_item_id, count(*) AS n_records
FROM stg_order_items
GROUP BY order_id, order_item_id
HAVING count(*) > 1
