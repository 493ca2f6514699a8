WITH named AS (
    SELECT *,
           [CASE it WHEN 'qty' THEN 'quantity' WHEN 'area' THEN 'region' ELSE it END
            FOR it IN string_split(lower(header), ',')] AS header_names
    FROM ($file_lines)
    WHERE NOT is_header AND string_split(lower(header), ',') <> $declared_columns
),
data_lines AS (
    SELECT file_key, line_text,
           CASE WHEN len(named.fields) = len(header_names) THEN [
               coalesce(named.fields[list_position(header_names, it)], '') FOR it IN $declared_columns
           ] END AS fields
    FROM named
),
raw AS ($typed_lines)
SELECT * EXCLUDE (real_date, amount, reason),
       if(corrupt_record IS NULL, coalesce(reason, 'clean'), 'malformed_record') AS outcome,
       if(reason IS NULL, amount::DOUBLE, NULL) AS revenue_clean
FROM ($judged_lines)
