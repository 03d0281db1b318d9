-- A 0 or 1 for every catalog movie and every genre of the catalog.
-- uses: popular_catalog, movie_genres
SELECT c.movie_id, g.genre, (m.genre IS NOT NULL)::INT AS flag
FROM popular_catalog c
CROSS JOIN (SELECT DISTINCT genre FROM movie_genres JOIN popular_catalog USING (movie_id)) g
LEFT JOIN movie_genres m ON m.movie_id = c.movie_id AND m.genre = g.genre
