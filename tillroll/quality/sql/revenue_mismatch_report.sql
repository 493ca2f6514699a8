WITH raw AS (FROM raw_sales),
gaps AS (SELECT *, revenue::DECIMAL(28, 2) - amount AS gap FROM ($judged_lines) WHERE reason IS NULL)
SELECT date_trunc('month', real_date)::DATE AS month,
       trim(category, ' ') AS category,
       count(*) AS row_count,
       count(*) - count(gap) AS unchecked_rows,
       count(*) FILTER (abs(gap) > 0.01) AS mismatch_rows,
       sum(if(gap > 0.01, gap, 0))::DOUBLE AS overstated,
       sum(if(gap < -0.01, -gap, 0))::DOUBLE AS understated
FROM gaps
GROUP BY 1, 2
