-- The movies that the busiest user has rated: how often, when and how well.
-- uses: busiest_user, dated_ratings
SELECT user_id, movie_id, title, count(*) AS n_views,
       min(view_time) AS first_view, max(view_time) AS last_view,
       avg(rating) FILTER (rating BETWEEN 0.5 AND 5) AS mean_rating
FROM dated_ratings JOIN busiest_user USING (user_id) LEFT JOIN movies USING (movie_id)
GROUP BY user_id, movie_id, title
