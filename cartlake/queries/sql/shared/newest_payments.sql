SELECT
    order_id, payment_sequential, payment_type, payment_installments,
    try_cast(payment_value AS DECIMAL(18, 2)) AS payment_value,
    try_cast(replace(payment_installments, '.', 'x') AS INT) AS installments
FROM bronze_order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY run_date DESC, ingested_at DESC) = 1
