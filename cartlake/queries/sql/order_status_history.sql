WITH runs AS (
    SELECT order_id, run_date, order_status FROM typed_orders
    QUALIFY row_number() OVER (PARTITION BY order_id, run_date ORDER BY ingested_at DESC) = 1
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY run_date)
        - row_number() OVER (PARTITION BY order_id, order_status ORDER BY run_date) AS island
    FROM runs
), spells AS (
    SELECT order_id, order_status, min(run_date) AS from_run FROM islands GROUP BY order_id, order_status, island
)
SELECT order_id, (row_number() OVER w)::INT AS spell_no, order_status, from_run, lead(from_run) OVER w AS to_run,
    to_run IS NULL AS is_current
FROM spells
WINDOW w AS (PARTITION BY order_id ORDER BY from_run)
