-- Each month's 10 movies with the most viewers, and their viewers of the month before.
-- uses: dated_ratings
WITH viewers AS (
    SELECT date_trunc('month', view_time)::DATE AS month_start, movie_id,
           count(DISTINCT user_id) AS n
    FROM dated_ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND view_time IS NOT NULL
    GROUP BY ALL
)
SELECT v.month_start,
       row_number() OVER (PARTITION BY v.month_start ORDER BY v.n DESC, v.movie_id)::INT AS rank_no,
       v.movie_id, title, v.n AS n_viewers, coalesce(p.n, 0) AS prev_viewers
FROM viewers v
LEFT JOIN viewers p ON p.movie_id = v.movie_id AND p.month_start + INTERVAL 1 MONTH = v.month_start
LEFT JOIN movies m ON m.movie_id = v.movie_id
QUALIFY rank_no <= 10
