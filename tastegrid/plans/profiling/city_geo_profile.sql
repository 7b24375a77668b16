-- Coordinates per city.
WITH profile AS (
    SELECT
        state,
        city,
        count(latitude) AS n,
        min(latitude) AS min_lat,
        max(latitude) AS max_lat,
        avg(latitude) AS avg_lat,
        quantile_disc(latitude, 0.5) AS median_lat,
        min(longitude) AS min_lon,
        max(longitude) AS max_lon,
        avg(longitude) AS avg_lon,
        quantile_disc(longitude, 0.5) AS median_lon
    FROM businesses
    GROUP BY state, city
)
SELECT
    *,
    CASE WHEN (max_lat - min_lat) * (max_lon - min_lon) = 0 THEN 0.1
        ELSE (max_lat - min_lat) * (max_lon - min_lon) END AS area
FROM profile
