SELECT purchase_month, order_status, orders,
       orders / sum(orders) OVER (PARTITION BY purchase_month) AS share
FROM (SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
             order_status, CAST(count(*) AS BIGINT) AS orders
      FROM stg_orders GROUP BY 1, 2) c
