WITH sources AS (
    SELECT order_id, run_date,
        (customer_id, order_status, purchase_ts, approved_ts, shipped_ts, delivered_ts, estimated_ts) AS sent
    FROM typed_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, run_date ORDER BY ingested_at DESC) = 1
), merges AS (
    SELECT s.run_date, t.order_id IS NULL AS is_new, s.sent IS DISTINCT FROM t.sent AS differs
    FROM sources s ASOF LEFT JOIN sources t ON s.order_id = t.order_id AND s.run_date > t.run_date
)
SELECT
    run_date, count(*) AS bronze_rows, count(*) - count(order_id) AS rejected_rows,
    (SELECT count(*) FROM merges m WHERE m.run_date = b.run_date AND is_new) AS inserted,
    (SELECT count(*) FROM merges m WHERE m.run_date = b.run_date AND NOT is_new AND differs) AS updated,
    (SELECT count(*) FROM merges m WHERE m.run_date = b.run_date AND NOT is_new AND NOT differs) AS unchanged,
    (SELECT count(DISTINCT order_id) FROM sources s WHERE s.run_date <= b.run_date) AS table_rows
FROM bronze_orders b
GROUP BY run_date
