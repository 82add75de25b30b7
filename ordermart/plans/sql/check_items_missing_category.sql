SELECT order_id, order_item_id, product_id
FROM fct_order_items
WHERE product_category_name_english IS NULL
