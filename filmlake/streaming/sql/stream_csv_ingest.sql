SELECT source, file_name, count(*) FILTER (NOT malformed) AS landed,
       count(*) FILTER (list_count(texts) = list_count(declared)) AS complete,
       count(*) FILTER (malformed) AS quarantined, max(row_no) AS last_row_no
FROM (${parsed_records})
GROUP BY source, file_name
