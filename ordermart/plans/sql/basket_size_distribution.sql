SELECT items_per_order, orders, orders / sum(orders) OVER () AS share
FROM (SELECT items_per_order, CAST(count(*) AS BIGINT) AS orders
      FROM (SELECT order_id, CAST(count(*) AS BIGINT) AS items_per_order
            FROM stg_order_items GROUP BY order_id) b
      GROUP BY items_per_order) c
