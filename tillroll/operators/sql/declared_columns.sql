[
    'order_id', 'order_date', 'customer_id', 'product_name', 'category', 'region', 'quantity',
    'unit_price', 'discount_pct', 'revenue', 'payment_mode'
]
