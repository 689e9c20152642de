-- Products with volume in litres and an incomplete-information flag.
SELECT product_id, product_category_name, product_name_lenght, product_description_lenght,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm,
       now() AS loaded_at,
       CAST(product_length_cm * product_height_cm * product_width_cm AS DOUBLE) / 1000.0 AS product_volume_liters,
       (product_category_name IS NULL OR product_weight_g IS NULL OR product_length_cm IS NULL) AS incomplete_info
FROM products
WHERE product_id IS NOT NULL
