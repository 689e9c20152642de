-- Clean sellers: upper-cased city and state, region from the upper-cased state.
SELECT seller_id, seller_zip_code_prefix,
       upper(seller_city) AS seller_city, upper(seller_state) AS seller_state,
       now() AS loaded_at,
       CASE WHEN upper(seller_state) IN ('SP','RJ','MG','ES') THEN 'Southeast' WHEN upper(seller_state) IN ('BA','PE','CE','RN','PB','AL','SE','PI','MA') THEN 'Northeast' WHEN upper(seller_state) IN ('SC','RS','PR') THEN 'South' WHEN upper(seller_state) IN ('DF','GO','MT','MS') THEN 'Center-West' WHEN upper(seller_state) IN ('AM','RR','AP','PA','TO','AC','RO') THEN 'North' ELSE 'Unknown' END AS region
FROM sellers
WHERE seller_id IS NOT NULL
