SELECT product_category_name, CAST(count(*) AS BIGINT) AS products
FROM products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_translation t
                  WHERE t.product_category_name = p.product_category_name)
GROUP BY product_category_name
