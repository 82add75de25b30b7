SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_state,
       g.lat, g.lng
FROM stg_customers c
LEFT JOIN centroids g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix
