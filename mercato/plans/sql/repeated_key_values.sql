-- Key values occurring in more than one row of a column declared unique.
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM order_headers WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, CAST(seller_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM sellers WHERE seller_id IS NOT NULL GROUP BY seller_id HAVING count(*) > 1
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, CAST(product_category_name AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences
FROM category_translation WHERE product_category_name IS NOT NULL GROUP BY product_category_name HAVING count(*) > 1
