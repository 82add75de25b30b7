SELECT geolocation_zip_code_prefix, lat, lng, CAST(points AS BIGINT) AS points FROM centroids
