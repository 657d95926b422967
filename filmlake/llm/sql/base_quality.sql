WITH lists AS (
    SELECT doc_id, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(content, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM lists),
windows AS (
    SELECT doc_id, place, count(*) OVER ahead AS size, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
),
repeated AS (FROM windows WHERE size = 8 QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place + step) AS words_covered
    FROM repeated, range(8) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM lists LEFT JOIN covered USING (doc_id)
