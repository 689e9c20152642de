-- Per table: whole-row copies beyond the first, count and percentage.
SELECT table_name, rows, duplicate_rows, CASE WHEN rows > 0 THEN (sign(100.0::DOUBLE * (duplicate_rows) / (rows)) * floor(abs(100.0::DOUBLE * (duplicate_rows) / (rows)) * 100 + 0.5) / 100 + 0.0) END AS duplicate_pct FROM (
SELECT 'order_headers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_headers)) AS BIGINT) AS duplicate_rows FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS BIGINT) AS duplicate_rows FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS BIGINT) AS duplicate_rows FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS BIGINT) AS duplicate_rows FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS BIGINT) AS duplicate_rows FROM customers
UNION ALL
SELECT 'sellers' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS BIGINT) AS duplicate_rows FROM sellers
UNION ALL
SELECT 'products' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS BIGINT) AS duplicate_rows FROM products
UNION ALL
SELECT 'geolocation' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS BIGINT) AS duplicate_rows FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS BIGINT) AS duplicate_rows FROM category_translation
)
