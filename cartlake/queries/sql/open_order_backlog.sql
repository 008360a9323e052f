SELECT
    date_key,
    count(*) FILTER (bought = date_key) AS opened,
    count(*) FILTER (arrived = date_key) AS closed,
    count(bought) FILTER (arrived IS NULL OR arrived > date_key) AS open_orders,
    count(bought) FILTER ((arrived IS NULL OR arrived > date_key) AND promised < date_key) AS overdue_orders
FROM (SELECT unnest(range(DATE '2016-01-01', DATE '2018-07-01', INTERVAL 1 DAY))::DATE AS date_key)
LEFT JOIN (
    SELECT order_purchase_date AS bought, delivered_ts::DATE AS arrived, estimated_ts::DATE AS promised
    FROM newest_orders
    WHERE order_status IS DISTINCT FROM 'canceled' AND year(purchase_ts) >= 2016 AND coalesce(lead_time_days, 0) >= 0
) ON bought <= date_key
GROUP BY date_key
