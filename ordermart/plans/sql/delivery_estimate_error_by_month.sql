SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
       CAST(count(*) AS BIGINT) AS delivered_orders,
       avg(margin_days) AS avg_margin_days,
       CAST(count(*) FILTER (WHERE margin_days < 0) AS BIGINT) AS late_orders
FROM (SELECT *, date_diff('day', CAST(order_delivered_customer_date AS DATE),
                          CAST(order_estimated_delivery_date AS DATE)) AS margin_days
      FROM stg_orders
      WHERE order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL) o
GROUP BY 1
