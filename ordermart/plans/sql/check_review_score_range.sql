SELECT review_id, review_score FROM order_reviews
WHERE review_score IS NOT NULL AND (review_score < 1 OR review_score > 5)
