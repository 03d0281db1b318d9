-- The number of rows in each output of the movie work.
-- uses: popular_movies, rating_events, popular_catalog, content_recommendations
SELECT 'movies_sel' AS output_name, count(*) AS n_rows FROM popular_movies
UNION ALL SELECT 'ratings_final', count(*) FROM rating_events
UNION ALL SELECT 'movies_final', count(*) FROM popular_catalog
UNION ALL SELECT 'rating_events', count(*) FROM rating_events
UNION ALL SELECT 'movie_features', count(*) FROM popular_catalog
UNION ALL SELECT 'recommendations', count(*) FROM content_recommendations
