-- Per column: type, non-NULL and NULL counts and percentages (NaN as NULL).
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(count(order_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(count(customer_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(customer_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(customer_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(customer_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(customer_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_status' AS column_name, 'string' AS data_type, CAST(count(order_status) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_status) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_status)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_status)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_status)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_status)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_purchase_timestamp' AS column_name, 'string' AS data_type, CAST(count(order_purchase_timestamp) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_purchase_timestamp) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_purchase_timestamp)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_purchase_timestamp)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_purchase_timestamp)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_purchase_timestamp)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_approved_at' AS column_name, 'string' AS data_type, CAST(count(order_approved_at) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_approved_at) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_approved_at)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_approved_at)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_approved_at)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_approved_at)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_carrier_date' AS column_name, 'string' AS data_type, CAST(count(order_delivered_carrier_date) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_delivered_carrier_date) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_delivered_carrier_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_delivered_carrier_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_delivered_carrier_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_delivered_carrier_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_delivered_customer_date' AS column_name, 'string' AS data_type, CAST(count(order_delivered_customer_date) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_delivered_customer_date) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_delivered_customer_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_delivered_customer_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_delivered_customer_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_delivered_customer_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_estimated_delivery_date' AS column_name, 'string' AS data_type, CAST(count(order_estimated_delivery_date) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_estimated_delivery_date) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_estimated_delivery_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_estimated_delivery_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_estimated_delivery_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_estimated_delivery_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_headers
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(count(order_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, 'bigint' AS data_type, CAST(count(order_item_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_item_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_item_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_item_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_item_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_item_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(count(product_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, CAST(count(seller_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(seller_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(seller_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(seller_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(seller_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(seller_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, 'string' AS data_type, CAST(count(shipping_limit_date) AS BIGINT) AS non_null,
       CAST(count(*) - count(shipping_limit_date) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(shipping_limit_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(shipping_limit_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(shipping_limit_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(shipping_limit_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN isnan(price) THEN NULL ELSE price END) AS BIGINT) AS non_null,
       CAST(count(*) - count(CASE WHEN isnan(price) THEN NULL ELSE price END) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(price) THEN NULL ELSE price END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(price) THEN NULL ELSE price END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(CASE WHEN isnan(price) THEN NULL ELSE price END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(CASE WHEN isnan(price) THEN NULL ELSE price END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END) AS BIGINT) AS non_null,
       CAST(count(*) - count(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(count(order_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, 'bigint' AS data_type, CAST(count(payment_sequential) AS BIGINT) AS non_null,
       CAST(count(*) - count(payment_sequential) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(payment_sequential)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(payment_sequential)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(payment_sequential)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(payment_sequential)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, 'string' AS data_type, CAST(count(payment_type) AS BIGINT) AS non_null,
       CAST(count(*) - count(payment_type) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(payment_type)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(payment_type)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(payment_type)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(payment_type)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, 'bigint' AS data_type, CAST(count(payment_installments) AS BIGINT) AS non_null,
       CAST(count(*) - count(payment_installments) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(payment_installments)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(payment_installments)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(payment_installments)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(payment_installments)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END) AS BIGINT) AS non_null,
       CAST(count(*) - count(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, 'string' AS data_type, CAST(count(review_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(review_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(review_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(review_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(review_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(review_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, 'string' AS data_type, CAST(count(order_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(order_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(order_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(order_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, 'bigint' AS data_type, CAST(count(review_score) AS BIGINT) AS non_null,
       CAST(count(*) - count(review_score) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(review_score)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(review_score)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(review_score)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(review_score)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, 'string' AS data_type, CAST(count(review_comment_title) AS BIGINT) AS non_null,
       CAST(count(*) - count(review_comment_title) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(review_comment_title)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(review_comment_title)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(review_comment_title)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(review_comment_title)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, 'string' AS data_type, CAST(count(review_comment_message) AS BIGINT) AS non_null,
       CAST(count(*) - count(review_comment_message) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(review_comment_message)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(review_comment_message)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(review_comment_message)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(review_comment_message)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, 'string' AS data_type, CAST(count(review_creation_date) AS BIGINT) AS non_null,
       CAST(count(*) - count(review_creation_date) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(review_creation_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(review_creation_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(review_creation_date)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(review_creation_date)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, 'string' AS data_type, CAST(count(review_answer_timestamp) AS BIGINT) AS non_null,
       CAST(count(*) - count(review_answer_timestamp) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(review_answer_timestamp)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(review_answer_timestamp)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(review_answer_timestamp)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(review_answer_timestamp)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM order_reviews
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'string' AS data_type, CAST(count(customer_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(customer_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(customer_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(customer_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(customer_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, 'string' AS data_type, CAST(count(customer_unique_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(customer_unique_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(customer_unique_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(customer_unique_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(customer_unique_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(customer_unique_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, 'string' AS data_type, CAST(count(customer_zip_code_prefix) AS BIGINT) AS non_null,
       CAST(count(*) - count(customer_zip_code_prefix) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(customer_zip_code_prefix)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(customer_zip_code_prefix)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(customer_zip_code_prefix)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(customer_zip_code_prefix)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, 'string' AS data_type, CAST(count(customer_city) AS BIGINT) AS non_null,
       CAST(count(*) - count(customer_city) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(customer_city)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(customer_city)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(customer_city)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(customer_city)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, 'string' AS data_type, CAST(count(customer_state) AS BIGINT) AS non_null,
       CAST(count(*) - count(customer_state) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(customer_state)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(customer_state)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(customer_state)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(customer_state)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM customers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, 'string' AS data_type, CAST(count(seller_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(seller_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(seller_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(seller_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(seller_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(seller_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, 'string' AS data_type, CAST(count(seller_zip_code_prefix) AS BIGINT) AS non_null,
       CAST(count(*) - count(seller_zip_code_prefix) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(seller_zip_code_prefix)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(seller_zip_code_prefix)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(seller_zip_code_prefix)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(seller_zip_code_prefix)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, 'string' AS data_type, CAST(count(seller_city) AS BIGINT) AS non_null,
       CAST(count(*) - count(seller_city) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(seller_city)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(seller_city)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(seller_city)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(seller_city)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, 'string' AS data_type, CAST(count(seller_state) AS BIGINT) AS non_null,
       CAST(count(*) - count(seller_state) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(seller_state)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(seller_state)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(seller_state)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(seller_state)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM sellers
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, 'string' AS data_type, CAST(count(product_id) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_id) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_id)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_id)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, CAST(count(product_category_name) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_category_name) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_category_name)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_category_name)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_category_name)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_category_name)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, 'bigint' AS data_type, CAST(count(product_name_lenght) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_name_lenght) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_name_lenght)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_name_lenght)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_name_lenght)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_name_lenght)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, 'bigint' AS data_type, CAST(count(product_description_lenght) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_description_lenght) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_description_lenght)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_description_lenght)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_description_lenght)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_description_lenght)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, 'bigint' AS data_type, CAST(count(product_photos_qty) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_photos_qty) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_photos_qty)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_photos_qty)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_photos_qty)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_photos_qty)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, 'bigint' AS data_type, CAST(count(product_weight_g) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_weight_g) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_weight_g)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_weight_g)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_weight_g)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_weight_g)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, 'bigint' AS data_type, CAST(count(product_length_cm) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_length_cm) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_length_cm)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_length_cm)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_length_cm)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_length_cm)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, 'bigint' AS data_type, CAST(count(product_height_cm) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_height_cm) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_height_cm)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_height_cm)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_height_cm)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_height_cm)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, 'bigint' AS data_type, CAST(count(product_width_cm) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_width_cm) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_width_cm)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_width_cm)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_width_cm)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_width_cm)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM products
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, 'string' AS data_type, CAST(count(geolocation_zip_code_prefix) AS BIGINT) AS non_null,
       CAST(count(*) - count(geolocation_zip_code_prefix) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(geolocation_zip_code_prefix)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(geolocation_zip_code_prefix)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(geolocation_zip_code_prefix)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(geolocation_zip_code_prefix)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END) AS BIGINT) AS non_null,
       CAST(count(*) - count(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, 'double' AS data_type, CAST(count(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END) AS BIGINT) AS non_null,
       CAST(count(*) - count(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, 'string' AS data_type, CAST(count(geolocation_city) AS BIGINT) AS non_null,
       CAST(count(*) - count(geolocation_city) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(geolocation_city)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(geolocation_city)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(geolocation_city)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(geolocation_city)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, 'string' AS data_type, CAST(count(geolocation_state) AS BIGINT) AS non_null,
       CAST(count(*) - count(geolocation_state) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(geolocation_state)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(geolocation_state)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(geolocation_state)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(geolocation_state)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM geolocation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, 'string' AS data_type, CAST(count(product_category_name) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_category_name) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_category_name)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_category_name)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_category_name)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_category_name)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, 'string' AS data_type, CAST(count(product_category_name_english) AS BIGINT) AS non_null,
       CAST(count(*) - count(product_category_name_english) AS BIGINT) AS null_count,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(*) - count(product_category_name_english)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(*) - count(product_category_name_english)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS null_percentage,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (count(product_category_name_english)) / (count(*))) * floor(abs(100.0::DOUBLE * (count(product_category_name_english)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS non_null_percentage
FROM category_translation
