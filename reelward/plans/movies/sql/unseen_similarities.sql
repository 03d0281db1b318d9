-- The cosine between each user's profile and each catalog movie that they have not seen.
-- uses: user_profiles, movie_vectors, viewings
SELECT u.user_id, m.movie_id, title,
       coalesce(list_dot_product(u.profile, m.vector) / nullif(u.norm * m.norm, 0), 0)
           AS similarity
FROM (SELECT user_id, list(weight ORDER BY feature) AS profile, sqrt(sum(weight * weight)) AS norm
      FROM user_profiles GROUP BY user_id) u
CROSS JOIN movie_vectors m
ANTI JOIN viewings v ON v.user_id = u.user_id AND v.movie_id = m.movie_id
