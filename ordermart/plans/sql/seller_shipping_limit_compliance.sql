SELECT i.seller_id, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE h.order_delivered_carrier_date > i.shipping_limit_date) AS BIGINT)
           AS late_lines,
       count(*) FILTER (WHERE h.order_delivered_carrier_date > i.shipping_limit_date) / count(*)
           AS late_share
FROM order_items i
JOIN (SELECT DISTINCT order_id, order_delivered_carrier_date FROM shop_orders
      WHERE order_id IS NOT NULL AND order_delivered_carrier_date IS NOT NULL) h
  ON i.order_id = h.order_id
WHERE i.seller_id IS NOT NULL
GROUP BY i.seller_id
