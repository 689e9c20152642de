-- Per product category: products, items sold, orders, exact revenue and mean rating, with English name.
WITH sp AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           now() AS loaded_at,
           CAST(product_length_cm * product_height_cm * product_width_cm AS DOUBLE) / 1000.0 AS product_volume_liters,
           (product_category_name IS NULL OR product_weight_g IS NULL OR product_length_cm IS NULL) AS incomplete_info
    FROM products
    WHERE product_id IS NOT NULL
),
si AS (
    WITH items AS (
        SELECT order_id, order_item_id, product_id, seller_id,
               CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(shipping_limit_date, 'T', ' ') AS TIMESTAMP) END AS shipping_limit_date,
               CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
               CASE WHEN isnan(freight_value) THEN NULL ELSE freight_value END AS freight_value
        FROM order_items
        WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL
    )
    SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value,
           now() AS loaded_at,
           price + coalesce(freight_value, 0.0) AS total_item_cost,
           coalesce(price < 0 OR freight_value < 0, false) AS has_invalid_values
    FROM items
),
sr AS (
    WITH r AS (
        SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
               CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(review_creation_date, 'T', ' ') AS TIMESTAMP) END AS review_creation_date,
               CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(review_answer_timestamp, 'T', ' ') AS TIMESTAMP) END AS review_answer_timestamp
        FROM order_reviews
        WHERE order_id IS NOT NULL AND review_score IS NOT NULL
    )
    SELECT review_id, order_id, review_score, review_comment_title, review_comment_message,
           review_creation_date, review_answer_timestamp, now() AS loaded_at,
           CASE review_score WHEN 5 THEN 'Very Positive' WHEN 4 THEN 'Positive' WHEN 3 THEN 'Neutral'
                WHEN 2 THEN 'Negative' WHEN 1 THEN 'Very Negative' ELSE 'Unknown' END AS sentiment,
           review_answer_timestamp IS NOT NULL AS seller_responded,
           CAST(date_sub('day', review_creation_date, review_answer_timestamp) AS BIGINT) AS days_to_respond
    FROM r
),
prods AS (SELECT product_category_name, CAST(count(*) AS BIGINT) AS products FROM sp GROUP BY product_category_name),
lines AS (SELECT si.order_id, si.price, sp.product_category_name FROM si JOIN sp ON si.product_id = sp.product_id),
sales AS (
    SELECT product_category_name, CAST(count(*) AS BIGINT) AS items_sold, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
           (CAST(sum(CAST(round(price * 100) AS BIGINT)) AS DOUBLE) / 100) AS revenue
    FROM lines GROUP BY product_category_name
),
rating AS (
    SELECT l.product_category_name, (sign(avg(r.review_score)) * floor(abs(avg(r.review_score)) * 100 + 0.5) / 100 + 0.0) AS avg_rating
    FROM lines l LEFT JOIN sr r ON l.order_id = r.order_id GROUP BY l.product_category_name
)
SELECT p.product_category_name, t.product_category_name_english AS category_english, p.products,
       coalesce(s.items_sold, 0) AS items_sold, coalesce(s.orders, 0) AS orders, s.revenue, ra.avg_rating
FROM prods p
LEFT JOIN sales s ON p.product_category_name IS NOT DISTINCT FROM s.product_category_name
LEFT JOIN rating ra ON p.product_category_name IS NOT DISTINCT FROM ra.product_category_name
LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
