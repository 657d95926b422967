WITH a AS (${yearly_ratings}), b AS (${genre_mood_ratings}), c AS (${studio_tier_ratings})
${answer_figures}
