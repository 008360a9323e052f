SELECT * FROM (
    SELECT order_id, unnest([
        if(purchase_ts IS NULL, 'no_purchase_time', NULL),
        if(year(purchase_ts) NOT BETWEEN 2016 AND 2025, 'purchase_outside_calendar', NULL),
        if(approved_ts < purchase_ts, 'approved_before_purchase', NULL),
        if(shipped_ts < approved_ts, 'shipped_before_approved', NULL),
        if(delivered_ts < shipped_ts, 'delivered_before_shipped', NULL),
        if(delivered_ts < purchase_ts, 'delivered_before_purchase', NULL),
        if(order_status = 'delivered' AND delivered_ts IS NULL, 'delivered_without_time', NULL)
    ]) AS violation, order_status, source_file
    FROM newest_orders
)
WHERE violation IS NOT NULL
