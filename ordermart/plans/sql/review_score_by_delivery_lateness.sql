SELECT delivery_class, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(avg_review_score) AS BIGINT) AS reviewed_orders,
       avg(avg_review_score) AS avg_review_score,
       CASE WHEN count(avg_review_score) > 0
            THEN count(*) FILTER (WHERE avg_review_score <= 2) / count(avg_review_score) END
           AS low_score_share
FROM (SELECT *,
             CASE WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
                  WHEN CAST(order_delivered_customer_date AS DATE)
                       > CAST(order_estimated_delivery_date AS DATE) THEN 'late'
                  ELSE 'on_time' END AS delivery_class
      FROM fct_orders) f
GROUP BY delivery_class
