-- Order lines with product and seller attributes.
WITH stg_order_items AS (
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
stg_products AS (
    SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
           product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
           now() AS loaded_at,
           CAST(product_length_cm * product_height_cm * product_width_cm AS DOUBLE) / 1000.0 AS product_volume_liters,
           (product_category_name IS NULL OR product_weight_g IS NULL OR product_length_cm IS NULL) AS incomplete_info
    FROM products
    WHERE product_id IS NOT NULL
),
stg_sellers AS (
    SELECT seller_id, seller_zip_code_prefix,
           upper(seller_city) AS seller_city, upper(seller_state) AS seller_state,
           now() AS loaded_at,
           CASE WHEN upper(seller_state) IN ('SP','RJ','MG','ES') THEN 'Southeast' WHEN upper(seller_state) IN ('BA','PE','CE','RN','PB','AL','SE','PI','MA') THEN 'Northeast' WHEN upper(seller_state) IN ('SC','RS','PR') THEN 'South' WHEN upper(seller_state) IN ('DF','GO','MT','MS') THEN 'Center-West' WHEN upper(seller_state) IN ('AM','RR','AP','PA','TO','AC','RO') THEN 'North' ELSE 'Unknown' END AS region
    FROM sellers
    WHERE seller_id IS NOT NULL
)
SELECT i.order_id, i.order_item_id, i.product_id, p.product_category_name, i.seller_id,
       s.seller_city, s.seller_state, s.region AS seller_region, i.price, i.freight_value, i.total_item_cost,
       p.product_weight_g, p.product_volume_liters, i.has_invalid_values, i.shipping_limit_date, i.loaded_at
FROM stg_order_items i
LEFT JOIN stg_products p ON i.product_id = p.product_id
LEFT JOIN stg_sellers s ON i.seller_id = s.seller_id
