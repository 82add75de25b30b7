SELECT i.order_id, CAST(i.items AS DOUBLE) AS items_total, CAST(p.paid AS DOUBLE) AS paid_total,
       CAST(p.paid - i.items AS DOUBLE) AS difference
FROM (SELECT order_id, sum(CAST(total_item_value AS DECIMAL(18, 2))) AS items
      FROM stg_order_items GROUP BY order_id) i
JOIN (SELECT order_id, sum(CAST(payment_value AS DECIMAL(18, 2))) AS paid
      FROM stg_order_payments GROUP BY order_id) p ON i.order_id = p.order_id
WHERE abs(p.paid - i.items) >= 0.02
