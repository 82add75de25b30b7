SELECT payment_type, payments, CAST(total AS DOUBLE) AS total_value,
       CASE WHEN sum(total) OVER () <> 0
            THEN CAST(total / sum(total) OVER () AS DOUBLE) END AS value_share,
       orders
FROM (SELECT payment_type, CAST(count(*) AS BIGINT) AS payments,
             sum(CAST(payment_value AS DECIMAL(18, 2))) AS total,
             CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM stg_order_payments GROUP BY payment_type) t
