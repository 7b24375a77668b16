-- Businesses by listed stars and review count.
SELECT
    business_id, name, state, stars, review_count,
    row_number() OVER (
        ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id
    ) AS overall_rank,
    row_number() OVER (
        PARTITION BY state ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id
    ) AS state_rank
FROM businesses
