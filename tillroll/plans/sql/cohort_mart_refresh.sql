WITH sales AS ($loaded_warehouse), staged AS ($staged_lines)
$customer_cohorts
