-- Per numeric column: quartiles, 1.5 IQR fences and values outside them.
SELECT table_name, column_name, q1, q3, lower_fence, upper_fence, outliers FROM (
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(order_item_id AS DOUBLE) AS v FROM order_items) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(order_item_id AS DOUBLE) AS v FROM order_items)) q
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE) AS v FROM order_items) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(CASE WHEN isnan(price) THEN NULL ELSE price END AS DOUBLE) AS v FROM order_items)) q
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS DOUBLE) AS v FROM order_items) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS DOUBLE) AS v FROM order_items)) q
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(payment_sequential AS DOUBLE) AS v FROM order_payments) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(payment_sequential AS DOUBLE) AS v FROM order_payments)) q
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(payment_installments AS DOUBLE) AS v FROM order_payments) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(payment_installments AS DOUBLE) AS v FROM order_payments)) q
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END AS DOUBLE) AS v FROM order_payments) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(CASE WHEN isnan(payment_value) THEN NULL ELSE payment_value END AS DOUBLE) AS v FROM order_payments)) q
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(review_score AS DOUBLE) AS v FROM order_reviews) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(review_score AS DOUBLE) AS v FROM order_reviews)) q
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(product_name_lenght AS DOUBLE) AS v FROM products) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(product_name_lenght AS DOUBLE) AS v FROM products)) q
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(product_description_lenght AS DOUBLE) AS v FROM products) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(product_description_lenght AS DOUBLE) AS v FROM products)) q
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(product_photos_qty AS DOUBLE) AS v FROM products) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(product_photos_qty AS DOUBLE) AS v FROM products)) q
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(product_weight_g AS DOUBLE) AS v FROM products) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(product_weight_g AS DOUBLE) AS v FROM products)) q
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(product_length_cm AS DOUBLE) AS v FROM products) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(product_length_cm AS DOUBLE) AS v FROM products)) q
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(product_height_cm AS DOUBLE) AS v FROM products) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(product_height_cm AS DOUBLE) AS v FROM products)) q
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(product_width_cm AS DOUBLE) AS v FROM products) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(product_width_cm AS DOUBLE) AS v FROM products)) q
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END AS DOUBLE) AS v FROM geolocation) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END AS DOUBLE) AS v FROM geolocation)) q
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, q.q1, q.q3, q.q1 - 1.5 * (q.q3 - q.q1) AS lower_fence, q.q3 + 1.5 * (q.q3 - q.q1) AS upper_fence,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT CAST(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END AS DOUBLE) AS v FROM geolocation) x
        WHERE x.v < q.q1 - 1.5 * (q.q3 - q.q1) OR x.v > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM (SELECT CAST(CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END AS DOUBLE) AS v FROM geolocation)) q
)
