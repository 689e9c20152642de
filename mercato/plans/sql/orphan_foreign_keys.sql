-- Child key values with no parent row, per relationship.
SELECT 'order_headers' AS child_table, 'customer_id' AS child_column, CAST(customer_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS child_rows
FROM order_headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) GROUP BY customer_id
UNION ALL
SELECT 'order_items' AS child_table, 'order_id' AS child_column, CAST(order_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS child_rows
FROM order_items WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_payments' AS child_table, 'order_id' AS child_column, CAST(order_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS child_rows
FROM order_payments WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_reviews' AS child_table, 'order_id' AS child_column, CAST(order_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS child_rows
FROM order_reviews WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL) GROUP BY order_id
UNION ALL
SELECT 'order_items' AS child_table, 'product_id' AS child_column, CAST(product_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS child_rows
FROM order_items WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL) GROUP BY product_id
UNION ALL
SELECT 'order_items' AS child_table, 'seller_id' AS child_column, CAST(seller_id AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS child_rows
FROM order_items WHERE seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL) GROUP BY seller_id
UNION ALL
SELECT 'products' AS child_table, 'product_category_name' AS child_column, CAST(product_category_name AS VARCHAR) AS orphan_value, CAST(count(*) AS BIGINT) AS child_rows
FROM products WHERE product_category_name IS NOT NULL AND product_category_name NOT IN (SELECT product_category_name FROM category_translation WHERE product_category_name IS NOT NULL) GROUP BY product_category_name
