-- Per zip prefix: points, located points and mean location of the located ones.
WITH g AS (
    SELECT geolocation_zip_code_prefix AS zip,
           CASE WHEN isnan(geolocation_lat) THEN NULL ELSE geolocation_lat END AS lat,
           CASE WHEN isnan(geolocation_lng) THEN NULL ELSE geolocation_lng END AS lng
    FROM geolocation
)
SELECT zip AS geolocation_zip_code_prefix, CAST(count(*) AS BIGINT) AS points,
       CAST(count(*) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS BIGINT) AS located_points,
       avg(lat) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS mean_lat,
       avg(lng) FILTER (WHERE lat IS NOT NULL AND lng IS NOT NULL) AS mean_lng
FROM g GROUP BY zip
