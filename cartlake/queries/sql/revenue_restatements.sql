WITH runs AS (
    SELECT run_date AS run FROM bronze_orders UNION SELECT run_date FROM bronze_order_items
), orders_then AS (
    SELECT run, order_id, purchase_ts
    FROM runs JOIN typed_orders ON run_date <= run
    QUALIFY row_number() OVER (PARTITION BY run, order_id ORDER BY run_date DESC, ingested_at DESC) = 1
), items_then AS (
    SELECT run, order_id, price + freight_value AS total
    FROM runs JOIN typed_items ON run_date <= run
    WHERE order_item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run, order_id, order_item_id ORDER BY run_date DESC, ingested_at DESC) = 1
), reported AS (
    SELECT run, date_trunc('month', purchase_ts)::DATE AS purchase_month, sum(total) AS revenue
    FROM items_then JOIN orders_then USING (run, order_id)
    WHERE year(purchase_ts) BETWEEN 2016 AND 2025
    GROUP BY ALL
), carried_over AS (
    SELECT next_run AS run, purchase_month, revenue AS earlier_revenue
    FROM reported JOIN (SELECT run, lead(run) OVER (ORDER BY run) AS next_run FROM runs) USING (run)
    WHERE next_run IS NOT NULL
)
SELECT
    purchase_month, run AS run_date,
    (coalesce(revenue, 0) - coalesce(earlier_revenue, 0))::DOUBLE AS revenue_change,
    coalesce(revenue, 0)::DOUBLE AS revenue_after
FROM reported FULL JOIN carried_over USING (run, purchase_month)
WHERE revenue_change <> 0
