WITH staged AS ($staged_warehouse)
$customer_cohorts
