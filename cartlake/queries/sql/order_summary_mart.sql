SELECT
    order_id, order_status, order_purchase_date AS purchase_date, customer_unique_id, customer_state,
    goods.*, paid.*, rated.*
FROM newest_orders o LEFT JOIN newest_customers USING (customer_id),
LATERAL (
    SELECT count(*) AS item_count, count(DISTINCT seller_id) AS seller_count,
        sum(price)::DOUBLE AS goods_amount, sum(freight_value)::DOUBLE AS freight_amount
    FROM newest_items i WHERE i.order_id = o.order_id
) goods,
LATERAL (
    SELECT sum(payment_value)::DOUBLE AS paid_amount,
        first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential) AS main_payment_type
    FROM newest_payments p WHERE p.order_id = o.order_id
) paid,
LATERAL (
    SELECT count(*) AS review_count, avg(score) FILTER (score BETWEEN 1 AND 5) AS mean_review_score
    FROM newest_reviews r WHERE r.order_id = o.order_id
) rated
