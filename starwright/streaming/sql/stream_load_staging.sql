-- What each file of the extract brings to staging. A header is the line without a record_id.
WITH lines AS (
    SELECT file_id, record_id,
           array_to_string([chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw), '..')], '') AS line
    FROM (SELECT file_id, record_id, record AS raw FROM extract_records WHERE octet_length(record) > 0
          UNION ALL SELECT file_id, NULL, header FROM extract_files)
),
split AS (
    SELECT file_id, record_id,
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM lines
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)*')
),
headers AS (
    SELECT file_id, [translate(lower(trim(field)), ' ()/', '_') FOR field IN fields] AS names
    FROM split WHERE record_id IS NULL
),
staged AS (
    SELECT file_id, fields[list_position(names, 'order_date_dateorders')] AS written,
           try_strptime(regexp_extract(written, '^\d\d?/\d\d?/\d{4} \d\d?:\d\d$'), '%m/%d/%Y %H:%M') AS ordered_at
    FROM split JOIN headers USING (file_id)
    WHERE record_id IS NOT NULL AND len(fields) <= len(names)
)
SELECT file_id, count(*) AS staged_rows, count(*) - count(ordered_at) AS undated_rows,
       min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at
FROM staged
GROUP BY file_id
