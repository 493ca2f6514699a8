WITH staged AS ($staged_warehouse)
$product_performance
