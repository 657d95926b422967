WITH credits AS (${rated_credits}),
traits AS (
    SELECT id, list(trait) AS traits
    FROM (
        SELECT id, 'studio ' || studio AS trait FROM credits
        UNION ALL SELECT id, 'genre ' || genre FROM (${kept_genres})
    )
    GROUP BY id
),
small AS (FROM credits WHERE films < 20),
pairs AS (
    SELECT DISTINCT a.id, b.id AS similar_id
    FROM small a JOIN small b USING (studio) WHERE a.id <> b.id
),
scored AS (
    SELECT p.*, len(list_intersect(a.traits, b.traits)) AS shared,
           shared / (len(a.traits) + len(b.traits) - shared) AS similarity
    FROM pairs p JOIN traits a ON a.id = p.id JOIN traits b ON b.id = p.similar_id
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY similarity DESC, similar_id))::INT AS place,
       similar_id, similarity
FROM scored QUALIFY place <= 5
