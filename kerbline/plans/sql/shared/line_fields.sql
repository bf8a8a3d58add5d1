-- Each line with its fields as a list. Enclosing quotes are removed and empty fields are null.
SELECT *,
       [nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
FROM {input}
