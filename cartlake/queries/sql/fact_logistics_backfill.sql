SELECT
    order_id, customer_id AS customer_key, order_purchase_date AS date_key, lead_time_days, delay_days,
    CASE
        WHEN order_status = 'canceled' THEN 'Canceled'
        WHEN order_status = 'delivered' THEN if(delay_days > 0, 'Delivered Late', 'Delivered OnTime')
        ELSE if(estimated_ts < TIMESTAMP '2017-12-01', 'Delayed In Transit', 'In Transit OnTime')
    END AS delivery_status_detail
FROM typed_orders
WHERE run_date <= '2017-12-01'
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY run_date DESC, ingested_at DESC) = 1
