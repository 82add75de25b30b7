SELECT CASE WHEN w.product_weight_g IS NULL THEN 'unknown'
            WHEN w.product_weight_g >= 0 AND w.product_weight_g < 250 THEN '<250'
            WHEN w.product_weight_g >= 250 AND w.product_weight_g < 1000 THEN '250-1000'
            WHEN w.product_weight_g >= 1000 AND w.product_weight_g < 5000 THEN '1000-5000'
            WHEN w.product_weight_g >= 5000 THEN '5000+'
            ELSE 'unknown' END AS weight_band,
       CAST(count(*) AS BIGINT) AS lines, avg(i.freight_value) AS avg_freight,
       avg(i.price) AS avg_price
FROM stg_order_items i
LEFT JOIN (SELECT DISTINCT product_id, product_weight_g FROM stg_products) w
       ON i.product_id = w.product_id
GROUP BY 1
