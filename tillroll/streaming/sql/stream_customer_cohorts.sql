WITH raw AS (FROM raw_sales), sales AS ($cleaned_lines), staged AS ($staged_lines)
$customer_cohorts
