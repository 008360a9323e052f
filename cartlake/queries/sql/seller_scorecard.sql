SELECT seller_id AS seller_key, sold.*, rated.*
FROM newest_sellers s,
LATERAL (
    SELECT count(*) AS item_count, coalesce(sum(price), 0)::DOUBLE AS gmv,
        count(*) FILTER (shipped_ts > shipping_limit_ts) AS late_dispatch_items,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
        count(DISTINCT order_id) FILTER (order_status = 'delivered' AND delay_days > 0) AS late_orders
    FROM sold_items i WHERE i.seller_id = s.seller_id
) sold,
LATERAL (
    SELECT count(*) AS review_count, avg(score) AS mean_review_score
    FROM newest_reviews JOIN (SELECT DISTINCT seller_id, order_id FROM sold_items) i USING (order_id)
    WHERE i.seller_id = s.seller_id AND score BETWEEN 1 AND 5
) rated
