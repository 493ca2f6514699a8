WITH monthly AS (
    SELECT region, order_month AS month, coalesce($exact_revenue, 0) AS amount
    FROM ($staged_warehouse)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT monthly.*, other.amount AS other_amount, date_diff('month', other.month, monthly.month) AS back
    FROM monthly JOIN monthly AS other ON other.region IS NOT DISTINCT FROM monthly.region
)
SELECT region, month,
       amount::DOUBLE AS revenue,
       (sum(other_amount) FILTER (back >= 0 AND back < month(month)))::DOUBLE AS year_to_date,
       amount::DOUBLE / nullif(max(other_amount) FILTER (back = 1), 0) AS ratio_to_last_month,
       amount::DOUBLE / nullif(max(other_amount) FILTER (back = 12), 0) AS ratio_to_last_year
FROM compared
GROUP BY region, month, amount
