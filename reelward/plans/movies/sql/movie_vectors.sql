-- Each catalog movie's vector, as it is and less its mean.
-- uses: vector_cells, movie_features
SELECT movie_id, title, list(x ORDER BY feature) AS vector, sqrt(sum(x * x)) AS norm,
       list(x - mean ORDER BY feature) AS centered,
       CASE WHEN min(x) < max(x) THEN sqrt(sum((x - mean) * (x - mean))) END AS centered_norm
FROM (SELECT *, avg(x) OVER (PARTITION BY movie_id) AS mean FROM vector_cells)
JOIN movie_features USING (movie_id)
GROUP BY movie_id, title
