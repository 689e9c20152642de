-- Per timestamp or double column: rows, NULL input and values that fail to parse.
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE order_approved_at IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE order_approved_at IS NOT NULL AND (CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND (CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND (CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE isnan(price)) AS BIGINT) AS failures FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE isnan(freight_value)) AS BIGINT) AS failures FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE isnan(payment_value)) AS BIGINT) AS failures FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE review_creation_date IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE review_creation_date IS NOT NULL AND (CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND (CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) END) IS NULL) AS BIGINT) AS failures FROM order_reviews
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE isnan(geolocation_lat)) AS BIGINT) AS failures FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS null_input,
       CAST(count(*) FILTER (WHERE isnan(geolocation_lng)) AS BIGINT) AS failures FROM geolocation
