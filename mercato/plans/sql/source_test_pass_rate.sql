-- Rules passed, rules declared and the pass rate of the 42 source rules.
WITH t AS (
    SELECT table_name, column_name, check_name, failures, failures = 0 AS passed FROM (
    SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS BIGINT) AS failures FROM order_headers
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS BIGINT) AS failures FROM order_headers
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_item_id IS NULL) AS BIGINT) AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE shipping_limit_date IS NULL) AS BIGINT) AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'price' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS failures FROM order_items
    UNION ALL
    SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE freight_value IS NULL) AS BIGINT) AS failures FROM order_items
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS BIGINT) AS failures FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_city IS NULL) AS BIGINT) AS failures FROM customers
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_state IS NULL) AS BIGINT) AS failures FROM customers
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE seller_id IS NULL) AS BIGINT) AS failures FROM sellers
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS BIGINT) AS failures FROM sellers
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE seller_city IS NULL) AS BIGINT) AS failures FROM sellers
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE seller_state IS NULL) AS BIGINT) AS failures FROM sellers
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM products
    UNION ALL
    SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE payment_sequential IS NULL) AS BIGINT) AS failures FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE payment_installments IS NULL) AS BIGINT) AS failures FROM order_payments
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE payment_value IS NULL) AS BIGINT) AS failures FROM order_payments
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE review_id IS NULL) AS BIGINT) AS failures FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE review_score IS NULL) AS BIGINT) AS failures FROM order_reviews
    UNION ALL
    SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE review_creation_date IS NULL) AS BIGINT) AS failures FROM order_reviews
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS BIGINT) AS failures FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE geolocation_lat IS NULL) AS BIGINT) AS failures FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE geolocation_lng IS NULL) AS BIGINT) AS failures FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE geolocation_city IS NULL) AS BIGINT) AS failures FROM geolocation
    UNION ALL
    SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE geolocation_state IS NULL) AS BIGINT) AS failures FROM geolocation
    UNION ALL
    SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_category_name IS NULL) AS BIGINT) AS failures FROM category_translation
    UNION ALL
    SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_category_name_english IS NULL) AS BIGINT) AS failures FROM category_translation
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'products' AS table_name, 'product_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT product_id FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1)
    UNION ALL
    SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT order_status) FILTER (WHERE order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')) AS BIGINT) AS failures FROM order_headers
    UNION ALL
    SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT payment_type) FILTER (WHERE payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined')) AS BIGINT) AS failures FROM order_payments
    )
)
SELECT CAST(count(*) FILTER (WHERE passed) AS BIGINT) AS passed_rules, CAST(42 AS BIGINT) AS total_rules,
       count(*) FILTER (WHERE passed) / 42.0 AS pass_rate
FROM t
