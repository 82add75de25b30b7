SELECT raw_city,
       array_to_string(list_transform(
           regexp_extract_all(raw_city, '[^\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]*[\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]|[^\t\n\x0B\f\r\x{85}\p{Z}\[\](){}/|\\<>!?@"^#$&~_,.:;*%+-]+'),
           lambda p: upper(p[1]) || lower(p[2:])), '') AS city_title,
       CAST(count(DISTINCT src) AS INTEGER) AS sources
FROM (SELECT customer_city AS raw_city, 1 AS src FROM customers WHERE customer_city IS NOT NULL
      UNION ALL
      SELECT seller_city, 2 FROM sellers WHERE seller_city IS NOT NULL
      UNION ALL
      SELECT geolocation_city, 3 FROM geolocation WHERE geolocation_city IS NOT NULL) c
GROUP BY raw_city
