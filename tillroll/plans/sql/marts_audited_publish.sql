WITH earlier AS (WITH staged AS ($staged_warehouse) FROM ($mart_totals)),
candidate AS (
    WITH sales AS ($loaded_warehouse), staged AS ($staged_lines)
    SELECT *, list_sum(gaps)::BIGINT AS failures FROM ($mart_totals)
)
SELECT mart,
       candidate.row_count AS candidate_rows,
       failures,
       failures = 0 AS published,
       if(failures = 0, candidate.row_count, earlier.row_count) AS live_rows,
       if(failures = 0, candidate.revenue, earlier.revenue) AS live_revenue
FROM candidate JOIN earlier USING (mart)
