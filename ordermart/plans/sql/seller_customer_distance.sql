SELECT i.order_id, i.order_item_id, i.seller_id, i.freight_value,
       2 * 6371.0 * asin(sqrt(
           pow(sin(radians(cp.lat - sp.lat) / 2), 2)
           + cos(radians(sp.lat)) * cos(radians(cp.lat))
             * pow(sin(radians(cp.lng - sp.lng) / 2), 2))) AS distance_km
FROM stg_order_items i
LEFT JOIN (SELECT o.order_id, g.lat, g.lng
           FROM stg_orders o
           LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
           LEFT JOIN centroids g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix) cp
       ON i.order_id = cp.order_id
LEFT JOIN (SELECT s.seller_id, g.lat, g.lng
           FROM stg_sellers s
           LEFT JOIN centroids g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix) sp
       ON i.seller_id = sp.seller_id
