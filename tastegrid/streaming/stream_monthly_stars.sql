-- Reviews per month and star value.
WITH timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN TRY_CAST(date AS TIMESTAMP) END AS time
    FROM reviews
)
SELECT date_trunc('month', time)::DATE AS month_start, stars, count(*) AS n FROM timed GROUP BY ALL
