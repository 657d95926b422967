WITH screened AS (
    SELECT row_no, source, file_name, numbers[1] AS id, texts[2] AS title, numbers[3] AS year,
           numbers[4] AS rating, texts[5] AS genre, numbers[6] AS genre_score, texts[7] AS studio,
           if(source IN ('imdb', 'rt'), year, id) AS key_number,
           CASE source WHEN 'movies' THEN '' WHEN 'genres' THEN genre WHEN 'studios' THEN studio
                ELSE title END AS key_text,
           CASE WHEN malformed THEN 'malformed'
                WHEN list_count(texts) < list_count(declared) OR list_count(fields) < len(names)
                    THEN 'incomplete'
                WHEN list_count([id, year, rating, genre_score])
                         < list_count([texts[1], texts[3], texts[4], texts[6]])
                     OR key_number <> trunc(key_number) OR try_cast(key_number AS BIGINT) IS NULL
                    THEN 'bad_number' END AS fault
    FROM (${parsed_records})
),
cleaned AS (
    SELECT *,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_no > min(row_no) OVER (PARTITION BY fault, source, key_number, key_text)
                    THEN 'duplicate'
                WHEN year NOT BETWEEN 1998 AND 2013 THEN 'out_of_range' END AS verdict,
           (strlen(title) > 200 OR strlen(studio) > 200
            OR strlen(genre) > if(source = 'imdb', 100, 200)) IS TRUE AS too_long
    FROM screened
)
SELECT c.*,
       CASE WHEN c.verdict IS NOT NULL THEN c.verdict
            WHEN c.source IN ('genres', 'studios') AND film.id IS NULL THEN 'orphan'
            WHEN c.too_long THEN 'too_long'
            WHEN film.too_long THEN 'orphan'
            ELSE 'loaded' END AS outcome
FROM cleaned c
LEFT JOIN (SELECT * FROM cleaned WHERE source = 'movies' AND verdict IS NULL) film ON film.id = c.id
