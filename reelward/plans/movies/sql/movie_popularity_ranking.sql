-- All listed movies ranked by views, then by mean valid rating.
SELECT movie_id,
       row_number() OVER (ORDER BY n_views DESC, round(mean_rating, 9) DESC NULLS LAST, movie_id)
           AS rank_no,
       title, n_views, n_viewers, mean_rating
FROM (
    SELECT m.movie_id, title, count(r.movie_id) AS n_views, count(DISTINCT user_id) AS n_viewers,
           avg(rating) FILTER (rating BETWEEN 0.5 AND 5) AS mean_rating
    FROM movies m LEFT JOIN ratings r ON m.movie_id = r.movie_id
    GROUP BY ALL
)
