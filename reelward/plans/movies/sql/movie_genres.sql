-- Each listed movie's distinct genres.
SELECT DISTINCT movie_id, genre
FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
WHERE genre <> ''
