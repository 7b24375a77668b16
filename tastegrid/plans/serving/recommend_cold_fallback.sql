-- The best-listed businesses, for the requests of users without a vector.
SELECT
    request_id,
    (row_number() OVER (
        PARTITION BY request_id
        ORDER BY stars DESC NULLS LAST, review_count DESC NULLS LAST, business_id
    ))::INT AS rec_rank,
    business_id, name, stars, review_count, b.state
FROM rec_requests AS r
ANTI JOIN user_factors USING (user_id)
JOIN businesses AS b ON coalesce(r.state, '') IN ('', b.state)
WHERE user_id IS NOT NULL
QUALIFY rec_rank <= count
