-- The businesses that each user reviewed, per state.
SELECT user_id, state, count(DISTINCT business_id) AS n_businesses
FROM reviews JOIN businesses USING (business_id)
WHERE user_id IS NOT NULL
GROUP BY user_id, state
