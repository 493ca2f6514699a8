WITH raw AS (
    SELECT file_key AS source_file, * EXCLUDE (file_key, corrupt_record) FROM ($typed_records)
)
$cleaned_lines
