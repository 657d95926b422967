WITH vectors AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS same_label,
           list_dot_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id <> v.vec_id
    WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scores
    WHERE same_label
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER best_first)::INTEGER AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
WINDOW best_first AS (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)
QUALIFY rank <= 5
