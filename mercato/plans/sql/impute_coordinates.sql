-- Geolocation rows with missing coordinates filled from the mean of their state and city.
WITH g AS (
    SELECT geolocation_zip_code_prefix,
           CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END AS lat,
           CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END AS lng,
           geolocation_city, geolocation_state
    FROM geolocation
),
m AS (SELECT geolocation_state, geolocation_city, avg(lat) AS mlat, avg(lng) AS mlng FROM g GROUP BY 1, 2)
SELECT g.geolocation_zip_code_prefix, coalesce(g.lat, m.mlat) AS geolocation_lat, coalesce(g.lng, m.mlng) AS geolocation_lng,
       g.geolocation_city, g.geolocation_state,
       (g.lat IS NULL AND m.mlat IS NOT NULL) OR (g.lng IS NULL AND m.mlng IS NOT NULL) AS imputed
FROM g LEFT JOIN m ON g.geolocation_state IS NOT DISTINCT FROM m.geolocation_state
                  AND g.geolocation_city IS NOT DISTINCT FROM m.geolocation_city
