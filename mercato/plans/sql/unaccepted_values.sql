-- Distinct values outside the accepted lists, with row counts.
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, order_status AS value, CAST(count(*) AS BIGINT) AS rows
FROM order_headers WHERE order_status IS NOT NULL AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved') GROUP BY order_status
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, payment_type AS value, CAST(count(*) AS BIGINT) AS rows
FROM order_payments WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined') GROUP BY payment_type
