WITH rated AS (
    SELECT * FROM ratings SEMI JOIN movies USING (movie_id) WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
), users AS (
    SELECT user_id, row_number() OVER (ORDER BY user_id) AS user_no FROM rated GROUP BY user_id HAVING count(*) >= 20
), activity AS (
    SELECT 'ratings.csv' AS file_name, user_no, movie_id, rating::DECIMAL(2, 1)::VARCHAR AS content, rated_at AS made_at
    FROM rated JOIN users USING (user_id)
    UNION ALL
    SELECT 'tags.csv', user_no, movie_id, tag_text, tagged_at
    FROM movie_tags JOIN users USING (user_id) SEMI JOIN movies USING (movie_id)
), released AS (
    SELECT movies.*, fields AS link
    FROM movies
    LEFT JOIN (FROM {{catalogue_lines}} WHERE file = 'links') USING (movie_id)
    WHERE movie_id IN (SELECT movie_id FROM activity)
), records AS (
    SELECT file_name, user_no, movie_id, content,
        [user_no::VARCHAR, movie_id::VARCHAR, content, floor(epoch_us(made_at) / 1e6)::BIGINT::VARCHAR] AS fields
    FROM activity
    UNION ALL
    SELECT 'movies.csv', 1, movie_id, '',
        [movie_id::VARCHAR, title, if(len(genres) > 0, array_to_string(genres, '|'), '(no genres listed)')]
    FROM released
    UNION ALL
    SELECT 'links.csv', 1, movie_id, '',
        [movie_id::VARCHAR, regexp_extract(link[2], '^[0-9]{1,18}$'), regexp_extract(link[3], '^[0-9]{1,18}$')]
    FROM released
    UNION ALL
    SELECT file_name, 0, 0, '', string_split(header, ',') FROM (VALUES
        ('ratings.csv', 'userId,movieId,rating,timestamp'), ('tags.csv', 'userId,movieId,tag,timestamp'),
        ('movies.csv', 'movieId,title,genres'), ('links.csv', 'movieId,imdbId,tmdbId')
    ) AS headers(file_name, header)
)
SELECT
    file_name,
    row_number() OVER (PARTITION BY file_name ORDER BY user_no, movie_id, content) AS line_no,
    array_to_string(list_transform(
        fields, lambda field: if(regexp_matches(field, '[",\r\n]'), '"' || replace(field, '"', '""') || '"', coalesce(field, ''))
    ), ',') AS line_text
FROM records
