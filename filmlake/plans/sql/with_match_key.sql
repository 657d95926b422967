-- The rows of "titled", which has raw_title and raw_year, with everything that follows from those.
SELECT *, nullif(normalized_title, '') || '_' || whole_year AS match_key
FROM (
    SELECT *,
           nullif(regexp_replace(raw_title, ${outer_space}, '', 'g'), '') AS trimmed_title,
           try_cast(trunc(raw_year) AS INT) AS whole_year,
           coalesce(trim(regexp_replace(regexp_replace(
               replace(lower(raw_title), '&', 'and'),
               '[^a-z0-9\t-\r\x1c-\x1f\x85\p{Z}]', '', 'g'),
               '[^a-z0-9]+', ' ', 'g')), '') AS normalized_title
    FROM titled
)
