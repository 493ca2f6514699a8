WITH current_uploads AS (
    FROM uploads
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
raw AS (
    SELECT object_key AS source_file, upload_id, raw_sales.* EXCLUDE (upload_id)
    FROM raw_sales JOIN current_uploads USING (upload_id)
)
$cleaned_lines
