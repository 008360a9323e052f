SELECT * EXCLUDE (installments) REPLACE (payment_value::DOUBLE AS payment_value), installments > 1 AS is_installment
FROM newest_payments
