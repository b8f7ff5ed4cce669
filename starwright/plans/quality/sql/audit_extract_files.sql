-- Each file's header against the staging columns, and its records by kind. A header has no record_id.
WITH lines AS (
    SELECT file_id, record_id, octet_length(raw) = 0 AS is_empty,
           concat(array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw), '..')], ''), ',')
               AS line
    FROM (SELECT file_id, record_id, record AS raw FROM extract_records
          UNION ALL SELECT file_id, NULL, header FROM extract_files)
),
split AS (
    SELECT *, regexp_full_match(line, '(("([^"]|"")*"|[^",\r\n]*),)*') AS is_well_quoted,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM lines
),
headers AS (
    SELECT file_id, [translate(lower(trim(field)), ' ()/', '_') FOR field IN fields] AS names,
           ARRAY(SELECT column_name FROM (DESCRIBE stg_orders)) AS expected
    FROM split WHERE record_id IS NULL
),
kinds AS (
    SELECT file_id,
           CASE WHEN is_empty THEN 'empty' WHEN NOT is_well_quoted OR len(fields) > len(names) THEN 'bad'
                WHEN len(fields) < len(names) THEN 'short' ELSE 'sound' END AS kind
    FROM split JOIN headers USING (file_id) WHERE record_id IS NOT NULL
)
SELECT file_id, file_name, len(names)::INT AS header_fields,
       array_to_string(list_sort([name FOR name IN expected IF name NOT IN names]), ',') AS missing_columns,
       array_to_string(list_sort([name FOR name IN list_distinct(names)
                                  IF name NOT IN expected AND name NOT IN ('product_description', 'product_image')]),
                       ',') AS extra_columns,
       array_to_string(list_sort([name FOR name IN list_distinct(names) IF list_histogram(names)[name] > 1]), ',')
           AS repeated_columns,
       count(kind) AS records,
       count(*) FILTER (kind = 'empty') AS empty_records, count(*) FILTER (kind = 'bad') AS bad_records,
       count(*) FILTER (kind = 'short') AS short_records, count(*) FILTER (kind = 'sound') AS sound_records
FROM extract_files JOIN headers USING (file_id) LEFT JOIN kinds USING (file_id)
GROUP BY file_id, file_name, names, expected
