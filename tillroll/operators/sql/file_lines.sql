-- Each non-empty landed line with its file's header and its unquoted fields.
SELECT *,
       arg_min(line_text, line_no) OVER file AS header,
       line_no = min(line_no) OVER file AS is_header,
       list_transform(
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
       ) AS fields
FROM csv_lines
WHERE line_text <> ''
WINDOW file AS (PARTITION BY file_key)
