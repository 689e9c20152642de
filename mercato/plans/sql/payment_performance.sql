-- Per payment type: payments, orders, exact value and success rate.
WITH p AS (
    SELECT order_id, payment_sequential, lower(payment_type) AS payment_type, payment_installments,
           payment_value, now() AS loaded_at,
           CASE WHEN payment_installments = 1 THEN 'Immediate'
                WHEN payment_installments BETWEEN 2 AND 3 THEN 'Short-term'
                WHEN payment_installments BETWEEN 4 AND 6 THEN 'Medium-term'
                ELSE 'Long-term' END AS payment_term_category
    FROM order_payments
    WHERE order_id IS NOT NULL AND NOT isnan(payment_value) AND payment_value > 0
),
o AS (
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
st AS (SELECT order_id, bool_or(order_status IN ('CANCELED', 'UNAVAILABLE')) AS failed FROM o GROUP BY order_id)
SELECT p.payment_type, CAST(count(*) AS BIGINT) AS payments, CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders,
       (CAST(sum(CAST(round(p.payment_value * 100) AS BIGINT)) AS DOUBLE) / 100) AS total_value,
       CASE WHEN count(*) > 0 THEN (sign(100.0::DOUBLE * (sum(CASE WHEN st.failed = false THEN 1 ELSE 0 END)) / (count(*))) * floor(abs(100.0::DOUBLE * (sum(CASE WHEN st.failed = false THEN 1 ELSE 0 END)) / (count(*))) * 100 + 0.5) / 100 + 0.0) END AS success_rate
FROM p LEFT JOIN st ON p.order_id = st.order_id GROUP BY p.payment_type
