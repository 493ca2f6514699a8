WITH raw AS (SELECT DISTINCT * EXCLUDE (quarantine_reason) FROM quarantine_backlog),
verdicts AS (
    SELECT *,
           CASE WHEN reason IS NOT NULL THEN reason
                WHEN EXISTS (
                    FROM warehouse_sales AS held
                    WHERE held.order_id = line.order_id
                      AND trim(held.product_name, ' ') IS NOT DISTINCT FROM trim(line.product_name, ' ')
                ) THEN 'already_loaded'
                ELSE 'released'
           END AS outcome
    FROM ($judged_lines) AS line
)
SELECT * EXCLUDE (real_date, amount, reason),
       if(outcome = 'released', amount::DOUBLE, NULL) AS revenue_clean
FROM verdicts
