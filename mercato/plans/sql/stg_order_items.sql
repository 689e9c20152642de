-- Clean order lines: NaN as NULL, line cost with NULL freight as 0, negative-value flag.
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
