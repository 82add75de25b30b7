SELECT t.seller_id, t.revenue, t.items, t.orders, s.avg_review_score,
       CASE WHEN s.timed > 0 THEN s.late / s.timed END AS late_share
FROM (SELECT seller_id, CAST(sum(CAST(price AS DECIMAL(18, 2))) AS DOUBLE) AS revenue,
             CAST(count(*) AS BIGINT) AS items, CAST(count(DISTINCT order_id) AS BIGINT) AS orders
      FROM fct_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id) t
LEFT JOIN (
    SELECT so.seller_id, avg(f.avg_review_score) AS avg_review_score,
           count(*) FILTER (WHERE f.order_delivered_customer_date IS NOT NULL
                              AND f.order_estimated_delivery_date IS NOT NULL) AS timed,
           count(*) FILTER (WHERE f.order_delivered_customer_date IS NOT NULL
                              AND f.order_estimated_delivery_date IS NOT NULL
                              AND CAST(f.order_delivered_customer_date AS DATE)
                                  > CAST(f.order_estimated_delivery_date AS DATE)) AS late
    FROM (SELECT DISTINCT seller_id, order_id FROM fct_order_items
          WHERE seller_id IS NOT NULL AND order_id IS NOT NULL) so
    JOIN (SELECT DISTINCT * FROM fct_orders) f ON so.order_id = f.order_id
    GROUP BY so.seller_id) s ON t.seller_id = s.seller_id
