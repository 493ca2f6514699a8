WITH staged AS ($staged_warehouse)
$sales_by_region
