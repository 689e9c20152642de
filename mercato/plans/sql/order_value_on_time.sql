-- Per staged order row: line count, exact line-cost total and on-time status.
WITH stg_orders AS (
    WITH parsed AS (
        SELECT order_id, customer_id, order_status,
               CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_purchase_timestamp, 'T', ' ') AS TIMESTAMP) END AS order_purchase_timestamp,
               CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_approved_at, 'T', ' ') AS TIMESTAMP) END AS order_approved_at,
               CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_delivered_carrier_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_carrier_date,
               CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_delivered_customer_date, 'T', ' ') AS TIMESTAMP) END AS order_delivered_customer_date,
               CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?') THEN try_cast(replace(order_estimated_delivery_date, 'T', ' ') AS TIMESTAMP) END AS order_estimated_delivery_date
        FROM order_headers
        WHERE order_id IS NOT NULL
    )
    SELECT order_id, customer_id, upper(order_status) AS order_status,
           order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
           order_delivered_customer_date, order_estimated_delivery_date,
           now() AS loaded_at,
           CAST(date_diff('day', CAST(order_estimated_delivery_date AS DATE), CAST(order_delivered_customer_date AS DATE)) AS BIGINT) AS days_late,
           coalesce(upper(order_status) = 'DELIVERED' AND order_delivered_customer_date <= order_estimated_delivery_date, false) AS delivered_on_time
    FROM parsed
),
stg_order_items AS (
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
basket AS (
    SELECT order_id, CAST(count(*) AS BIGINT) AS item_count, (CAST(sum(CAST(round(total_item_cost * 100) AS BIGINT)) AS DOUBLE) / 100) AS total_order_value
    FROM stg_order_items GROUP BY order_id
)
SELECT o.order_id, o.order_status, o.days_late, o.delivered_on_time, b.item_count, b.total_order_value
FROM stg_orders o LEFT JOIN basket b ON o.order_id = b.order_id
