SELECT CAST(date_trunc('month', order_purchase_date) AS DATE) AS purchase_month,
       CAST(sum(CAST(total_payment_value AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS orders
FROM fct_orders
GROUP BY 1
ORDER BY 1
