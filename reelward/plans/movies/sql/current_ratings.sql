-- Each user's latest valid rating of each movie.
SELECT user_id, movie_id, rating, rated_at
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
  AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY rated_at DESC NULLS LAST, rating DESC) = 1
