-- The review times, where the text is exactly a time.
WITH timed AS (
    SELECT *, CASE WHEN strftime(TRY_CAST(date AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = date
        THEN TRY_CAST(date AS TIMESTAMP) END AS time
    FROM reviews
)
SELECT review_id, time AS reviewed_at, date IS NOT NULL AND time IS NULL AS failed FROM timed
