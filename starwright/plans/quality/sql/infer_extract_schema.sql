-- The kinds of values in each CSV column, and the type that they imply. A header has no record_id.
WITH lines AS (
    SELECT file_id, record_id,
           concat(array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw), '..')], ''), ',')
               AS line
    FROM (SELECT file_id, record_id, record AS raw FROM extract_records WHERE octet_length(record) > 0
          UNION ALL SELECT file_id, NULL, header FROM extract_files)
),
split AS (
    SELECT file_id, record_id,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line, '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",\r\n]*),)*')
),
headers AS (
    SELECT file_id, [translate(lower(trim(field)), ' ()/', '_') FOR field IN fields] AS names
    FROM split WHERE record_id IS NULL
),
cells AS (
    SELECT column_name, fields[list_position(names, column_name)] AS text,
           CASE WHEN record_id IS NULL THEN NULL
                WHEN coalesce(text, '') IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None')
                    THEN 'missing'
                WHEN regexp_full_match(text, '-?[0-9]+') THEN 'integer'
                WHEN regexp_full_match(text, '-?[0-9]+\.[0-9]+') THEN 'decimal'
                ELSE 'text' END AS kind
    FROM (SELECT *, unnest(list_distinct(names)) AS column_name FROM headers) h
    LEFT JOIN split s ON s.file_id = h.file_id AND record_id IS NOT NULL AND len(fields) <= len(names)
)
SELECT column_name, count(kind) AS records, count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'integer') AS integers, count(*) FILTER (kind = 'decimal') AS decimals,
       count(*) FILTER (kind = 'text') AS texts,
       CASE WHEN integers + decimals + texts = 0 THEN 'empty' WHEN texts > 0 THEN 'string'
            WHEN decimals > 0 OR missing > 0 THEN 'double' ELSE 'bigint' END AS inferred_type
FROM cells
GROUP BY column_name
