SELECT
    purchase_month, payment_type, count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(payment_value), 0)::DOUBLE AS paid_amount,
    paid_amount / nullif(sum(sum(payment_value)) OVER (PARTITION BY purchase_month), 0) AS paid_share,
    count(*) FILTER (installments > 1) AS installment_payments,
    avg(installments) FILTER (installments > 1) AS mean_installments
FROM newest_payments
JOIN (SELECT order_id, date_trunc('month', purchase_ts)::DATE AS purchase_month FROM newest_orders) USING (order_id)
WHERE year(purchase_month) BETWEEN 2016 AND 2025
GROUP BY purchase_month, payment_type
