WITH staged AS ($staged_warehouse)
$daily_summary
