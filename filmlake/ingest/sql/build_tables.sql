WITH kept AS (${kept_rows})
SELECT * FROM kept
WHERE NOT EXISTS (
    SELECT 1 FROM kept
    WHERE strlen(title) > 200 OR strlen(studio) > 200
       OR strlen(genre) > if(table_name = 'imdb', 100, 200)
)
