SELECT d.order_purchase_date, d.orders,
       (SELECT sum(e.orders) FROM (SELECT order_purchase_date, count(*) AS orders
                                   FROM stg_orders GROUP BY 1) e
        WHERE e.order_purchase_date BETWEEN d.order_purchase_date - INTERVAL 6 DAY
                                        AND d.order_purchase_date) / 7.0 AS avg_7d
FROM (SELECT order_purchase_date, CAST(count(*) AS BIGINT) AS orders
      FROM stg_orders GROUP BY 1) d
