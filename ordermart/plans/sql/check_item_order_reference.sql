SELECT i.order_id, i.order_item_id, i.product_id
FROM fct_order_items i
WHERE i.order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fct_orders o WHERE o.order_id = i.order_id)
