-- The first catalog movie that bears the title of the most rated one.
-- uses: popular_catalog
SELECT min(movie_id) AS movie_id
FROM popular_catalog
WHERE title = (SELECT title FROM popular_catalog WHERE title IS NOT NULL
               ORDER BY n_ratings DESC, movie_id LIMIT 1)
