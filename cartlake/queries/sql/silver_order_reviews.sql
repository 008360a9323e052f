SELECT * RENAME (score AS review_score) FROM newest_reviews
