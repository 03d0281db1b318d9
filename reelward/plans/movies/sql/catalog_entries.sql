-- The year in which each popular movie passed 10 ratings.
-- uses: dated_ratings
SELECT movie_id, max(n_so_far)::BIGINT AS n_ratings, min(yr)::INT AS entered_year,
       min(n_so_far)::BIGINT AS n_at_entry
FROM (
    SELECT movie_id, yr, count(*) OVER (PARTITION BY movie_id ORDER BY yr) AS n_so_far
    FROM (SELECT movie_id, coalesce(year(view_time), 0) AS yr FROM dated_ratings)
    WHERE movie_id IS NOT NULL
)
WHERE n_so_far > 10
GROUP BY movie_id
