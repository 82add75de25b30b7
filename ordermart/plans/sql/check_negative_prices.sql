SELECT order_id, price FROM order_items WHERE price < 0
