-- Source rows dropped by each staging filter, per model and first applicable reason.
SELECT 'stg_orders' AS model_name, l.reason, CAST(count(x.reason) AS BIGINT) AS rejected_rows
FROM (VALUES ('order_id null')) l(reason) LEFT JOIN (SELECT CASE WHEN order_id IS NULL THEN 'order_id null' END AS reason FROM order_headers) x ON x.reason = l.reason
GROUP BY l.reason
UNION ALL
SELECT 'stg_customers' AS model_name, l.reason, CAST(count(x.reason) AS BIGINT) AS rejected_rows
FROM (VALUES ('customer_id null')) l(reason) LEFT JOIN (SELECT CASE WHEN customer_id IS NULL THEN 'customer_id null' END AS reason FROM customers) x ON x.reason = l.reason
GROUP BY l.reason
UNION ALL
SELECT 'stg_sellers' AS model_name, l.reason, CAST(count(x.reason) AS BIGINT) AS rejected_rows
FROM (VALUES ('seller_id null')) l(reason) LEFT JOIN (SELECT CASE WHEN seller_id IS NULL THEN 'seller_id null' END AS reason FROM sellers) x ON x.reason = l.reason
GROUP BY l.reason
UNION ALL
SELECT 'stg_products' AS model_name, l.reason, CAST(count(x.reason) AS BIGINT) AS rejected_rows
FROM (VALUES ('product_id null')) l(reason) LEFT JOIN (SELECT CASE WHEN product_id IS NULL THEN 'product_id null' END AS reason FROM products) x ON x.reason = l.reason
GROUP BY l.reason
UNION ALL
SELECT 'stg_order_items' AS model_name, l.reason, CAST(count(x.reason) AS BIGINT) AS rejected_rows
FROM (VALUES ('order_id null'), ('product_id null'), ('seller_id null')) l(reason) LEFT JOIN (SELECT CASE WHEN order_id IS NULL THEN 'order_id null' WHEN product_id IS NULL THEN 'product_id null' WHEN seller_id IS NULL THEN 'seller_id null' END AS reason FROM order_items) x ON x.reason = l.reason
GROUP BY l.reason
UNION ALL
SELECT 'stg_payments' AS model_name, l.reason, CAST(count(x.reason) AS BIGINT) AS rejected_rows
FROM (VALUES ('order_id null'), ('payment_value not positive')) l(reason) LEFT JOIN (SELECT CASE WHEN order_id IS NULL THEN 'order_id null' WHEN NOT coalesce(payment_value > 0 AND NOT isnan(payment_value), false) THEN 'payment_value not positive' END AS reason FROM order_payments) x ON x.reason = l.reason
GROUP BY l.reason
UNION ALL
SELECT 'stg_reviews' AS model_name, l.reason, CAST(count(x.reason) AS BIGINT) AS rejected_rows
FROM (VALUES ('order_id null'), ('review_score null')) l(reason) LEFT JOIN (SELECT CASE WHEN order_id IS NULL THEN 'order_id null' WHEN review_score IS NULL THEN 'review_score null' END AS reason FROM order_reviews) x ON x.reason = l.reason
GROUP BY l.reason
