WITH staged AS ($staged_warehouse)
SELECT DISTINCT customer_id, cohort_month FROM ($cohort_lines)
