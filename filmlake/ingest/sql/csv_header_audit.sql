WITH files AS (
    SELECT source, file_name, header,
           list_distinct(coalesce(any_value(declared), [])) AS expected,
           list_distinct([n FOR n IN coalesce(any_value(names), []) IF n <> '']) AS found,
           count(*) AS records, count(*) FILTER (malformed) AS malformed_records
    FROM (${parsed_records}) GROUP BY source, file_name, header
)
SELECT source, file_name, header,
       list_sort([n FOR n IN expected IF NOT list_contains(found, n)]) AS missing_columns,
       list_sort([n FOR n IN found IF NOT list_contains(expected, n)]) AS extra_columns,
       records, malformed_records
FROM files
