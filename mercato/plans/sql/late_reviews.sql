-- Reviews of delivered orders with days after delivery and a flag beyond 60 days.
WITH r AS (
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
)
SELECT r.review_id, r.order_id, r.review_creation_date, o.order_delivered_customer_date,
       CAST(date_diff('day', CAST(o.order_delivered_customer_date AS DATE), CAST(r.review_creation_date AS DATE)) AS BIGINT) AS days_after_delivery,
       date_diff('day', CAST(o.order_delivered_customer_date AS DATE), CAST(r.review_creation_date AS DATE)) > 60 AS is_late
FROM r JOIN o ON r.order_id = o.order_id
WHERE o.order_delivered_customer_date IS NOT NULL
