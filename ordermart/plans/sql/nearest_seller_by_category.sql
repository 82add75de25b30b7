SELECT d.customer_zip_code_prefix, d.product_category_name_english, d.item_lines, min(
       2 * 6371.0 * asin(sqrt(
           pow(sin(radians(s.lat - c.lat) / 2), 2)
           + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(s.lng - c.lng) / 2), 2)))) AS nearest_km
FROM (SELECT customer_zip_code_prefix, product_category_name_english, count(*) AS item_lines
      FROM (SELECT DISTINCT i.order_id, i.order_item_id, k.customer_zip_code_prefix, p.product_category_name_english
            FROM stg_order_items i
            JOIN stg_orders o ON i.order_id = o.order_id
            JOIN stg_customers k ON o.customer_id = k.customer_id
            JOIN stg_products p ON i.product_id = p.product_id
            WHERE p.product_category_name_english <> 'unknown') wanted
      GROUP BY ALL) d
LEFT JOIN centroids c ON d.customer_zip_code_prefix = c.geolocation_zip_code_prefix
LEFT JOIN (SELECT DISTINCT p.product_category_name_english, g.lat, g.lng
           FROM stg_order_items i
           JOIN stg_products p ON i.product_id = p.product_id
           JOIN stg_sellers z ON i.seller_id = z.seller_id
           JOIN centroids g ON z.seller_zip_code_prefix = g.geolocation_zip_code_prefix) s
       ON d.product_category_name_english = s.product_category_name_english
GROUP BY ALL
