WITH files AS (
    SELECT file_key,
           string_split(lower(arg_min(line_text, line_no) FILTER (line_text <> '')), ',') AS found,
           count(*) FILTER (line_text <> '') AS filled_lines,
           $declared_columns AS expected
    FROM csv_lines
    GROUP BY file_key
)
SELECT file_key,
       CASE WHEN found IS NULL THEN 'no_header'
            WHEN found = expected THEN 'ok'
            WHEN list_sort(found) = list_sort(expected) THEN 'reordered'
            ELSE 'changed'
       END AS status,
       coalesce(array_to_string([it FOR it IN expected IF it NOT IN coalesce(found, [])], ','), '')
           AS missing_columns,
       coalesce(array_to_string([it FOR it IN found IF it NOT IN expected], ','), '')
           AS extra_columns,
       greatest(filled_lines - 1, 0) AS data_lines
FROM files
