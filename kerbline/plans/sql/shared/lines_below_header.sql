-- The lines of each file that are neither its first nor blank.
SELECT *
FROM {input}
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name) AND trim(line) <> ''
