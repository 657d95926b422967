WITH texts AS (SELECT header AS text FROM csv_records UNION SELECT record FROM csv_records),
split AS (
    SELECT text,
           [if(f LIKE '"%', replace(substr(f, 2, length(f) - 2), '""', '"'), f)
            FOR f IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS parts
    FROM texts
    WHERE text <> '' AND regexp_full_match(text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
),
named AS (
    SELECT c.*, declared,
           [lower(regexp_replace(n, ${outer_space}, '', 'g')) FOR n IN h.parts] AS names,
           [if(f IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                     '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
               NULL, f) FOR f IN r.parts] AS fields,
           (declared IS NOT NULL AND len(r.parts) <= len(h.parts)) IS NOT TRUE AS malformed
    FROM csv_records c
    LEFT JOIN (${declared_columns}) USING (source)
    LEFT JOIN split h ON h.text = c.header
    LEFT JOIN split r ON r.text = c.record
),
bound AS (
    SELECT *, if(malformed, NULL, [fields[list_position(names, d)] FOR d IN declared]) AS texts
    FROM named
),
trimmed AS (
    SELECT *, [nullif(regexp_replace(t, ${outer_space}, '', 'g'), '') FOR t IN texts] AS tidy
    FROM bound
)
-- The lists are in the order id, title, year, rating, genre, genre_score, studio.
SELECT *,
       [if(regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL)
           FOR t IN tidy] AS numbers
FROM trimmed
