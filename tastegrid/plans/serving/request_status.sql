-- Whether each request can be served, and how many candidates it has.
WITH dataset AS (
    SELECT * FROM reviews
    SEMI JOIN reviewers USING (user_id)
    SEMI JOIN businesses USING (business_id)
),
scorable AS (
    SELECT * FROM businesses JOIN business_factors USING (business_id)
)
SELECT
    request_id,
    CASE
        WHEN user_id IS NULL OR count IS NULL OR count <= 0 THEN 'bad_request'
        WHEN user_id NOT IN (SELECT user_id FROM dataset) THEN 'unknown_user'
        WHEN user_id NOT IN (SELECT user_id FROM user_factors) THEN 'cold_user'
        ELSE 'ok' END AS status,
    (SELECT count(*) FROM scorable WHERE coalesce(r.state, '') IN ('', state)) AS n_candidates
FROM rec_requests AS r
