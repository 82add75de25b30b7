SELECT * FROM review_score_per_order
