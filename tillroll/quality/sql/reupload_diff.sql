WITH pairs AS (
    SELECT upload_id,
           lag(upload_id) OVER (PARTITION BY object_key ORDER BY uploaded_at, upload_id)
               AS previous_upload_id,
           object_key
    FROM uploads
    QUALIFY previous_upload_id IS NOT NULL
),
later AS (SELECT upload_id AS pair, * EXCLUDE (upload_id) FROM raw_sales),
earlier AS (
    SELECT pairs.upload_id AS pair, raw_sales.* EXCLUDE (upload_id)
    FROM raw_sales JOIN pairs ON raw_sales.upload_id = previous_upload_id
),
fates AS (
    SELECT pair, 'unchanged' AS fate FROM (FROM later INTERSECT ALL FROM earlier)
    UNION ALL
    SELECT pair, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL
    SELECT pair, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
)
SELECT pairs.*,
       count(*) FILTER (fate = 'unchanged') AS unchanged_rows,
       count(*) FILTER (fate = 'added') AS added_rows,
       count(*) FILTER (fate = 'removed') AS removed_rows
FROM pairs LEFT JOIN fates ON pair = upload_id
GROUP BY ALL
