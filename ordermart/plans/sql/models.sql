-- NaN amounts are tested through their text form ('nan'), which also holds
-- where a Parquet scan's isnan() does not see them.
stg_orders AS (
    SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
           order_delivered_carrier_date, order_delivered_customer_date,
           order_estimated_delivery_date,
           CAST(order_purchase_timestamp AS DATE) AS order_purchase_date,
           CAST(date_diff('day', CAST(order_purchase_timestamp AS DATE),
                          CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS delivery_days
    FROM shop_orders
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
stg_order_items AS (
    SELECT order_id, order_item_id, product_id, seller_id, price, freight_value,
           price + freight_value AS total_item_value
    FROM order_items
    WHERE order_id IS NOT NULL
      AND price >= 0 AND lower(CAST(price AS VARCHAR)) NOT LIKE '%nan'
      AND freight_value >= 0 AND lower(CAST(freight_value AS VARCHAR)) NOT LIKE '%nan'
),
stg_order_payments AS (
    SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value
    FROM order_payments
    WHERE order_id IS NOT NULL AND payment_value >= 0 AND lower(CAST(payment_value AS VARCHAR)) NOT LIKE '%nan'
),
stg_order_reviews AS (
    SELECT review_id, order_id, review_score, review_creation_date, review_answer_timestamp
    FROM order_reviews
    WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
),
stg_customers AS (
    SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
           array_to_string(list_transform(
               regexp_extract_all(customer_city, '[^\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]*[\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]|[^\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]+'),
               lambda p: upper(p[1]) || lower(p[2:])), '') AS customer_city,
           upper(customer_state) AS customer_state
    FROM customers
    WHERE customer_id IS NOT NULL
),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix,
           array_to_string(list_transform(
               regexp_extract_all(seller_city, '[^\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]*[\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]|[^\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]+'),
               lambda p: upper(p[1]) || lower(p[2:])), '') AS seller_city,
           upper(seller_state) AS seller_state
    FROM sellers
    WHERE seller_id IS NOT NULL
),
stg_products AS (
    SELECT p.product_id, p.product_category_name,
           coalesce(t.product_category_name_english, 'unknown') AS product_category_name_english,
           p.product_weight_g, p.product_length_cm, p.product_height_cm, p.product_width_cm
    FROM products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
    WHERE p.product_id IS NOT NULL
),
payments_per_order AS (
    SELECT order_id,
           CAST(sum(CAST(payment_value AS DECIMAL(18, 2))) AS DOUBLE) AS total_payment_value,
           CAST(count(*) AS BIGINT) AS payment_count
    FROM stg_order_payments
    GROUP BY order_id
),
review_score_per_order AS (
    SELECT order_id, avg(CAST(review_score AS DOUBLE)) AS avg_review_score
    FROM stg_order_reviews
    GROUP BY order_id
),
fct_orders AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_purchase_timestamp,
           o.order_purchase_date, o.order_delivered_customer_date,
           o.order_estimated_delivery_date, o.delivery_days,
           c.customer_city, c.customer_state,
           p.total_payment_value, p.payment_count, r.avg_review_score
    FROM stg_orders o
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN payments_per_order p ON o.order_id = p.order_id
    LEFT JOIN review_score_per_order r ON o.order_id = r.order_id
),
fct_order_items AS (
    SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
           i.total_item_value, p.product_category_name_english, s.seller_city, s.seller_state,
           o.order_purchase_date, o.order_status
    FROM stg_order_items i
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
    LEFT JOIN (SELECT order_id, order_purchase_date, order_status FROM stg_orders) o
           ON i.order_id = o.order_id
),
order_states AS (
    SELECT DISTINCT order_id, customer_state FROM fct_orders
),
items_with_state AS (
    SELECT i.*, s.customer_state
    FROM fct_order_items i JOIN order_states s ON i.order_id = s.order_id
),
centroids AS (
    SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS lat,
           avg(geolocation_lng) AS lng, count(*) AS points
    FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
          FROM geolocation
          WHERE geolocation_lat BETWEEN -35 AND 6 AND geolocation_lng BETWEEN -75 AND -30) s
    GROUP BY geolocation_zip_code_prefix
),
person_orders AS (
    SELECT c.customer_unique_id, f.order_id,
           min(f.order_purchase_timestamp) AS order_purchase_timestamp,
           min(f.order_purchase_date) AS order_purchase_date,
           max(f.total_payment_value) AS total_payment_value,
           min(f.customer_state) AS customer_state
    FROM fct_orders f
    JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM stg_customers) c
      ON f.customer_id = c.customer_id
    WHERE f.order_id IS NOT NULL
    GROUP BY c.customer_unique_id, f.order_id
)
