-- Every position of every catalog movie's vector.
-- uses: genre_cells, movie_features
SELECT movie_id, 'genre=' || genre AS feature, flag::DOUBLE AS x FROM genre_cells
UNION ALL
SELECT movie_id, 'year_scaled', year_scaled FROM movie_features
