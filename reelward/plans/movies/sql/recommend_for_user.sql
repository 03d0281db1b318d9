-- The busiest user's 11 nearest unseen movies.
-- uses: content_recommendations, busiest_user, user_profiles
SELECT rank_no, user_id, n_seen, movie_id, title, similarity
FROM content_recommendations
JOIN busiest_user USING (user_id)
JOIN (SELECT DISTINCT user_id, n_seen FROM user_profiles) USING (user_id)
