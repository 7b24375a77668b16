-- The dataset's rows per star value.
WITH dataset AS (
    SELECT * FROM reviews
    SEMI JOIN reviewers USING (user_id)
    SEMI JOIN businesses USING (business_id)
)
SELECT stars, count(*) AS n FROM dataset GROUP BY stars
