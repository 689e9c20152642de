-- Customers staged with the region looked up from the raw state.
SELECT customer_id, customer_unique_id, customer_zip_code_prefix,
       upper(customer_city) AS customer_city, upper(customer_state) AS customer_state,
       now() AS loaded_at,
       CASE WHEN customer_state IN ('SP','RJ','MG','ES') THEN 'Southeast' WHEN customer_state IN ('BA','PE','CE','RN','PB','AL','SE','PI','MA') THEN 'Northeast' WHEN customer_state IN ('SC','RS','PR') THEN 'South' WHEN customer_state IN ('DF','GO','MT','MS') THEN 'Center-West' WHEN customer_state IN ('AM','RR','AP','PA','TO','AC','RO') THEN 'North' ELSE 'Unknown' END AS region
FROM customers
WHERE customer_id IS NOT NULL
