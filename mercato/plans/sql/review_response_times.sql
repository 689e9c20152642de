-- Per sentiment: reviews, answered reviews and share, mean, exact median and longest days to answer.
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
)
SELECT sentiment, CAST(count(*) AS BIGINT) AS reviews,
       CAST(count(*) FILTER (WHERE seller_responded) AS BIGINT) AS answered_reviews,
       (sign(100.0::DOUBLE * count(*) FILTER (WHERE seller_responded) / count(*)) * floor(abs(100.0::DOUBLE * count(*) FILTER (WHERE seller_responded) / count(*)) * 100 + 0.5) / 100 + 0.0) AS answered_pct,
       avg(days_to_respond) AS avg_days_to_respond,
       quantile_cont(CAST(days_to_respond AS DOUBLE), 0.5) AS median_days_to_respond,
       max(days_to_respond) AS max_days_to_respond
FROM r GROUP BY sentiment
