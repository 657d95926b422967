WITH films AS (
    SELECT 'mood' AS comparison, genre_category = 'emotionally_positive' AS in_a, scaled_rating AS r
    FROM (${rated_moods})
    UNION ALL SELECT 'tier', max(films) >= 20, scaled_rating
    FROM (${rated_credits}) GROUP BY id, scaled_rating
),
moments AS (
    SELECT comparison, count(r) FILTER (in_a) AS films_a, count(r) FILTER (NOT in_a) AS films_b,
           avg(r) FILTER (in_a) AS mean_a, avg(r) FILTER (NOT in_a) AS mean_b,
           var_samp(r) FILTER (in_a) / films_a AS a, var_samp(r) FILTER (NOT in_a) / films_b AS b,
           count(DISTINCT (in_a, r)) > 2 AS varies
    FROM (SELECT unnest(['mood', 'tier']) AS comparison) LEFT JOIN films USING (comparison)
    GROUP BY comparison
)
SELECT comparison, films_a, films_b, mean_a, mean_b,
       if(varies, (mean_a - mean_b) / sqrt(a + b), NULL) AS t_statistic,
       if(varies, (a + b) ^ 2 / (a ^ 2 / (films_a - 1) + b ^ 2 / (films_b - 1)), NULL)
           AS degrees_of_freedom
FROM moments
