SELECT
    order_id, customer_id, order_status,
    try_cast(trim(order_purchase_timestamp) AS TIMESTAMP) AS purchase_ts,
    try_cast(trim(order_approved_at) AS TIMESTAMP) AS approved_ts,
    try_cast(trim(order_delivered_carrier_date) AS TIMESTAMP) AS shipped_ts,
    try_cast(trim(order_delivered_customer_date) AS TIMESTAMP) AS delivered_ts,
    try_cast(trim(order_estimated_delivery_date) AS TIMESTAMP) AS estimated_ts,
    (delivered_ts::DATE - purchase_ts::DATE)::INT AS lead_time_days,
    (delivered_ts::DATE - estimated_ts::DATE)::INT AS delay_days,
    coalesce(delivered_ts <= estimated_ts, false) AS is_on_time_delivery,
    purchase_ts::DATE AS order_purchase_date,
    run_date, ingested_at, source_file
FROM bronze_orders
WHERE order_id IS NOT NULL
