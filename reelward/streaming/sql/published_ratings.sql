-- Every rating row of a movie with more than 10.
-- uses: dated_ratings, popular_movies
SELECT user_id, movie_id, rating AS movie_rating, rated_at
FROM dated_ratings JOIN popular_movies USING (movie_id)
