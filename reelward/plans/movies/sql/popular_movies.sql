-- The movies with more than 10 rating rows.
SELECT movie_id, count(*) AS n_ratings
FROM ratings
WHERE movie_id IS NOT NULL
GROUP BY movie_id
HAVING count(*) > 10
