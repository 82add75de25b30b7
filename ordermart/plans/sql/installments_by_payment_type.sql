SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payments,
       avg(payment_value) AS avg_value
FROM stg_order_payments
GROUP BY payment_type, payment_installments
