SELECT
    order_id, customer_id AS customer_key, order_purchase_date AS date_key,
    purchase_ts, approved_ts, delivered_ts, estimated_ts, lead_time_days, delay_days,
    CASE
        WHEN order_status = 'canceled' THEN 'Canceled'
        WHEN order_status = 'delivered' THEN if(delay_days > 0, 'Delivered Late', 'Delivered OnTime')
        ELSE if(estimated_ts < TIMESTAMP '2018-07-01', 'Delayed In Transit', 'In Transit OnTime')
    END AS delivery_status_detail,
    CASE WHEN lead_time_days <= 2 THEN 'Flash (<48h)' WHEN lead_time_days <= 7 THEN 'Standard (1w)'
        ELSE 'Slow (>1w)' END AS speed_class
FROM newest_orders
