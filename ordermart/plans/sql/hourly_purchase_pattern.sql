SELECT weekday, hour, orders, orders / sum(orders) OVER () AS share
FROM (SELECT CAST(isodow(order_purchase_timestamp) AS INTEGER) AS weekday,
             CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
             CAST(count(*) AS BIGINT) AS orders
      FROM stg_orders GROUP BY 1, 2) c
