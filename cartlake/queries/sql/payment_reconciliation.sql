WITH bills AS (
    SELECT order_id, count(*) AS items,
        if(bool_or(price + freight_value IS NULL), NULL, sum(price + freight_value)) AS due
    FROM newest_items GROUP BY order_id
), receipts AS (
    SELECT order_id, count(*) AS payments, if(bool_or(payment_value IS NULL), NULL, sum(payment_value)) AS received
    FROM newest_payments GROUP BY order_id
)
SELECT
    order_id, coalesce(items, 0) AS item_count, coalesce(payments, 0) AS payment_count,
    due::DOUBLE AS billed, received::DOUBLE AS paid, (received - due)::DOUBLE AS difference,
    CASE WHEN items IS NULL THEN 'no_items' WHEN payments IS NULL THEN 'no_payments'
        WHEN received > due THEN 'overpaid' WHEN received < due THEN 'underpaid'
        WHEN received = due THEN 'settled' ELSE 'unknown' END AS status
FROM bills FULL JOIN receipts USING (order_id)
