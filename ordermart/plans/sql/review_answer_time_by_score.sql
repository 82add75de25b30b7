SELECT review_score, CAST(count(*) AS BIGINT) AS reviews, avg(answer_hours) AS avg_answer_hours,
       max(answer_hours) AS max_answer_hours,
       CAST(count(*) FILTER (WHERE answer_hours < 0) AS BIGINT) AS negative_answers
FROM (SELECT review_score,
             (epoch(review_answer_timestamp) - epoch(review_creation_date)) / 3600.0 AS answer_hours
      FROM stg_order_reviews) r
GROUP BY review_score
