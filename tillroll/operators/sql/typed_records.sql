-- The data lines of the files with the declared header, typed or marked as corrupt.
WITH data_lines AS (
    FROM ($file_lines)
    WHERE NOT is_header AND string_split(lower(header), ',') = $declared_columns
)
$typed_lines
