WITH ordered AS (
    SELECT upload_id,
           row_number() OVER (PARTITION BY object_key ORDER BY uploaded_at, upload_id) AS place,
           count(*) OVER (PARTITION BY object_key) AS versions
    FROM uploads
)
SELECT 1 AS run_no, *
FROM (WITH chosen AS (FROM ordered WHERE place = 1) FROM ($periods_after_uploads))
UNION ALL
SELECT 2, *
FROM (WITH chosen AS (FROM ordered WHERE place = versions) FROM ($periods_after_uploads))
