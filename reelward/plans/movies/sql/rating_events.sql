-- Each rating row of a popular movie, with its time and title.
-- uses: dated_ratings, popular_movies
SELECT user_id, movie_id, rating AS movie_rating, view_time, title
FROM dated_ratings JOIN popular_movies USING (movie_id) LEFT JOIN movies USING (movie_id)
