SELECT seller_state, CAST(count(*) AS BIGINT) AS items,
       CAST(count(*) FILTER (WHERE seller_state = customer_state) AS BIGINT) AS same_state_items,
       count(*) FILTER (WHERE seller_state = customer_state) / count(*) AS same_state_share
FROM items_with_state
WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY seller_state
