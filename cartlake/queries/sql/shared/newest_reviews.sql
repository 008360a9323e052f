SELECT
    review_id, order_id,
    try_cast(replace(review_score, '.', 'x') AS INT) AS score,
    review_comment_title, review_comment_message,
    try_cast(trim(review_creation_date) AS TIMESTAMP) AS created_at,
    try_cast(trim(review_answer_timestamp) AS TIMESTAMP) AS answered_at,
    CASE WHEN score >= 4 THEN 'Positive' WHEN score = 3 THEN 'Neutral' ELSE 'Negative' END AS sentiment,
    length(review_comment_message) > 1 AS has_comment
FROM bronze_order_reviews
WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY run_date DESC, ingested_at DESC, order_id NULLS LAST) = 1
