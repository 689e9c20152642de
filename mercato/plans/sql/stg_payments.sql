-- Positive payments with lower-cased type and a term class.
SELECT order_id, payment_sequential, lower(payment_type) AS payment_type, payment_installments,
       payment_value, now() AS loaded_at,
       CASE WHEN payment_installments = 1 THEN 'Immediate'
            WHEN payment_installments BETWEEN 2 AND 3 THEN 'Short-term'
            WHEN payment_installments BETWEEN 4 AND 6 THEN 'Medium-term'
            ELSE 'Long-term' END AS payment_term_category
FROM order_payments
WHERE order_id IS NOT NULL AND NOT isnan(payment_value) AND payment_value > 0
