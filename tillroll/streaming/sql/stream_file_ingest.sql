WITH raw AS ($typed_records)
SELECT file_key,
       if(corrupt_record IS NULL, coalesce(reason, 'clean'), 'malformed_record') AS outcome,
       count(*) AS line_count,
       (sum(amount) FILTER (reason IS NULL))::DOUBLE AS revenue
FROM ($judged_lines)
GROUP BY ALL
UNION ALL
SELECT file_key, 'refused_header', count(*), NULL
FROM ($file_lines)
WHERE NOT is_header AND string_split(lower(header), ',') <> $declared_columns
GROUP BY file_key
