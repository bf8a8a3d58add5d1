WITH cells AS (
    SELECT file_name, line_no = min(line_no) OVER (PARTITION BY file_name) AS in_header, fields
    FROM file_fields
), numbered AS (
    SELECT file_name, in_header, generate_subscripts(fields, 1)::INTEGER - 1 AS field_no, unnest(fields) AS text
    FROM cells
), tested AS (
    SELECT file_name, field_no, count(*) AS filled,
           bool_and(try_cast(regexp_extract(text, '^-?\d+$') AS INTEGER) IS NOT NULL) AS ints,
           bool_and(try_cast(regexp_extract(text, '^-?\d+$') AS BIGINT) IS NOT NULL) AS bigints,
           bool_and(try_cast(text AS DOUBLE) IS NOT NULL) AS doubles,
           bool_and(length(text) = 19 AND try_strptime(text, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AS times
    FROM numbered
    WHERE NOT in_header AND text IS NOT NULL
    GROUP BY ALL
)
SELECT file_name, field_no, coalesce(text, '') AS column_name, coalesce(filled, 0) AS filled,
       CASE WHEN ints THEN 'int' WHEN bigints THEN 'bigint' WHEN doubles THEN 'double' WHEN times THEN 'timestamp'
            ELSE 'string' END AS inferred_type
FROM numbered LEFT JOIN tested USING (file_name, field_no)
WHERE in_header
