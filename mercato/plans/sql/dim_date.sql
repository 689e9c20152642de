-- One row per calendar day of the purchase range with calendar attributes.
WITH o AS (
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
b AS (SELECT CAST(min(order_purchase_timestamp) AS DATE) AS lo, CAST(max(order_purchase_timestamp) AS DATE) AS hi FROM o),
d AS (SELECT CAST(g.generate_series AS DATE) AS full_date FROM b, generate_series(b.lo, b.hi, INTERVAL 1 DAY) g)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(month(full_date) AS INTEGER) AS month,
       CAST(isodow(full_date) AS INTEGER) AS day_of_week, isodow(full_date) >= 6 AS is_weekend
FROM d
