WITH cells AS (
    SELECT file_key, is_header, len(fields) AS width,
           generate_subscripts(fields, 1)::INTEGER AS position, unnest(fields) AS cell
    FROM ($file_lines)
),
inferred AS (
    SELECT file_key, position, head.cell AS column_name,
           count(body.cell) AS value_count,
           CASE WHEN count(body.cell) = 0 THEN 'empty'
                WHEN bool_and(body.cell SIMILAR TO '-?[0-9]+') THEN 'integer'
                WHEN bool_and(body.cell SIMILAR TO '-?[0-9]+(\.[0-9]+)?') THEN 'double'
                ELSE 'string'
           END AS inferred_type
    FROM (FROM cells WHERE is_header) AS head
    LEFT JOIN (FROM cells WHERE NOT is_header AND cell <> '') AS body USING (file_key, width, position)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN lower(column_name) IN ('quantity', 'discount_pct')
                THEN inferred_type IN ('empty', 'integer')
            WHEN lower(column_name) IN ('unit_price', 'revenue') THEN inferred_type <> 'string'
            ELSE true
       END AS fits
FROM inferred
