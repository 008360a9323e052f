SELECT delivery_status_detail, sentiment, count(*) AS review_count, count(*) FILTER (has_comment) AS commented_reviews,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery_status_detail) AS share_of_status
FROM newest_reviews JOIN order_deliveries USING (order_id)
GROUP BY delivery_status_detail, sentiment
