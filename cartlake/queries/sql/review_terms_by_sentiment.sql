SELECT term, count(*) AS review_count, count(*) FILTER (score < 3) AS negative_reviews,
    count(*) FILTER (score = 3) AS neutral_reviews, count(*) FILTER (score > 3) AS positive_reviews,
    negative_reviews / review_count AS negative_share
FROM (
    SELECT DISTINCT review_id, score,
        unnest(regexp_extract_all(lower(nfc_normalize(review_comment_message)), '\p{L}+')) AS term
    FROM newest_reviews
    WHERE score BETWEEN 1 AND 5
)
GROUP BY term
HAVING count(*) >= 5
