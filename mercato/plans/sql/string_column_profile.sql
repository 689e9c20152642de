-- Per text column: shortest and longest length in code points, empty strings.
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(min(length(order_id)) AS BIGINT) AS min_length, CAST(max(length(order_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_id) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(min(length(customer_id)) AS BIGINT) AS min_length, CAST(max(length(customer_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(customer_id) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, CAST(min(length(order_status)) AS BIGINT) AS min_length, CAST(max(length(order_status)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_status) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, CAST(min(length(order_purchase_timestamp)) AS BIGINT) AS min_length, CAST(max(length(order_purchase_timestamp)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_purchase_timestamp) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, CAST(min(length(order_approved_at)) AS BIGINT) AS min_length, CAST(max(length(order_approved_at)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_approved_at) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, CAST(min(length(order_delivered_carrier_date)) AS BIGINT) AS min_length, CAST(max(length(order_delivered_carrier_date)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_delivered_carrier_date) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, CAST(min(length(order_delivered_customer_date)) AS BIGINT) AS min_length, CAST(max(length(order_delivered_customer_date)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_delivered_customer_date) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, CAST(min(length(order_estimated_delivery_date)) AS BIGINT) AS min_length, CAST(max(length(order_estimated_delivery_date)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_estimated_delivery_date) = 0) AS BIGINT) AS empty_strings FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, CAST(min(length(order_id)) AS BIGINT) AS min_length, CAST(max(length(order_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_id) = 0) AS BIGINT) AS empty_strings FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, CAST(min(length(product_id)) AS BIGINT) AS min_length, CAST(max(length(product_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(product_id) = 0) AS BIGINT) AS empty_strings FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, CAST(min(length(seller_id)) AS BIGINT) AS min_length, CAST(max(length(seller_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(seller_id) = 0) AS BIGINT) AS empty_strings FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, CAST(min(length(shipping_limit_date)) AS BIGINT) AS min_length, CAST(max(length(shipping_limit_date)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(shipping_limit_date) = 0) AS BIGINT) AS empty_strings FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, CAST(min(length(order_id)) AS BIGINT) AS min_length, CAST(max(length(order_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_id) = 0) AS BIGINT) AS empty_strings FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, CAST(min(length(payment_type)) AS BIGINT) AS min_length, CAST(max(length(payment_type)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(payment_type) = 0) AS BIGINT) AS empty_strings FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, CAST(min(length(review_id)) AS BIGINT) AS min_length, CAST(max(length(review_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(review_id) = 0) AS BIGINT) AS empty_strings FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, CAST(min(length(order_id)) AS BIGINT) AS min_length, CAST(max(length(order_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(order_id) = 0) AS BIGINT) AS empty_strings FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, CAST(min(length(review_comment_title)) AS BIGINT) AS min_length, CAST(max(length(review_comment_title)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(review_comment_title) = 0) AS BIGINT) AS empty_strings FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, CAST(min(length(review_comment_message)) AS BIGINT) AS min_length, CAST(max(length(review_comment_message)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(review_comment_message) = 0) AS BIGINT) AS empty_strings FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, CAST(min(length(review_creation_date)) AS BIGINT) AS min_length, CAST(max(length(review_creation_date)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(review_creation_date) = 0) AS BIGINT) AS empty_strings FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, CAST(min(length(review_answer_timestamp)) AS BIGINT) AS min_length, CAST(max(length(review_answer_timestamp)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(review_answer_timestamp) = 0) AS BIGINT) AS empty_strings FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(min(length(customer_id)) AS BIGINT) AS min_length, CAST(max(length(customer_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(customer_id) = 0) AS BIGINT) AS empty_strings FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, CAST(min(length(customer_unique_id)) AS BIGINT) AS min_length, CAST(max(length(customer_unique_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(customer_unique_id) = 0) AS BIGINT) AS empty_strings FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, CAST(min(length(customer_zip_code_prefix)) AS BIGINT) AS min_length, CAST(max(length(customer_zip_code_prefix)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(customer_zip_code_prefix) = 0) AS BIGINT) AS empty_strings FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, CAST(min(length(customer_city)) AS BIGINT) AS min_length, CAST(max(length(customer_city)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(customer_city) = 0) AS BIGINT) AS empty_strings FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, CAST(min(length(customer_state)) AS BIGINT) AS min_length, CAST(max(length(customer_state)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(customer_state) = 0) AS BIGINT) AS empty_strings FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(min(length(seller_id)) AS BIGINT) AS min_length, CAST(max(length(seller_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(seller_id) = 0) AS BIGINT) AS empty_strings FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, CAST(min(length(seller_zip_code_prefix)) AS BIGINT) AS min_length, CAST(max(length(seller_zip_code_prefix)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(seller_zip_code_prefix) = 0) AS BIGINT) AS empty_strings FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, CAST(min(length(seller_city)) AS BIGINT) AS min_length, CAST(max(length(seller_city)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(seller_city) = 0) AS BIGINT) AS empty_strings FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, CAST(min(length(seller_state)) AS BIGINT) AS min_length, CAST(max(length(seller_state)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(seller_state) = 0) AS BIGINT) AS empty_strings FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(min(length(product_id)) AS BIGINT) AS min_length, CAST(max(length(product_id)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(product_id) = 0) AS BIGINT) AS empty_strings FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, CAST(min(length(product_category_name)) AS BIGINT) AS min_length, CAST(max(length(product_category_name)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(product_category_name) = 0) AS BIGINT) AS empty_strings FROM products
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, CAST(min(length(geolocation_zip_code_prefix)) AS BIGINT) AS min_length, CAST(max(length(geolocation_zip_code_prefix)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(geolocation_zip_code_prefix) = 0) AS BIGINT) AS empty_strings FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, CAST(min(length(geolocation_city)) AS BIGINT) AS min_length, CAST(max(length(geolocation_city)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(geolocation_city) = 0) AS BIGINT) AS empty_strings FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, CAST(min(length(geolocation_state)) AS BIGINT) AS min_length, CAST(max(length(geolocation_state)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(geolocation_state) = 0) AS BIGINT) AS empty_strings FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(min(length(product_category_name)) AS BIGINT) AS min_length, CAST(max(length(product_category_name)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(product_category_name) = 0) AS BIGINT) AS empty_strings FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, CAST(min(length(product_category_name_english)) AS BIGINT) AS min_length, CAST(max(length(product_category_name_english)) AS BIGINT) AS max_length,
       CAST(count(*) FILTER (WHERE length(product_category_name_english) = 0) AS BIGINT) AS empty_strings FROM category_translation
