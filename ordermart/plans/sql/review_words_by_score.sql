SELECT review_score, word, CAST(sum(n) AS BIGINT) AS occurrences, CAST(count(*) AS BIGINT) AS reviews
FROM (SELECT review_score, rid, word, count(*) AS n
      FROM (SELECT review_score, rid,
                   unnest(regexp_extract_all(lower(nfc_normalize(review_comment_message)),
                                             '[\pL\pN]+')) AS word
            FROM (SELECT *, row_number() OVER () AS rid FROM order_reviews
                  WHERE order_id IS NOT NULL AND review_score BETWEEN 1 AND 5
                    AND review_comment_message IS NOT NULL) r) w
      GROUP BY 1, 2, 3) x
GROUP BY 1, 2
