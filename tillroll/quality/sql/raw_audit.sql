SELECT count(*) AS total_rows,
       count(*) FILTER (customer_id IS NULL) AS null_customers,
       count(*) FILTER (unit_price < 0) AS negative_prices,
       count(*) FILTER (quantity = 0) AS zero_quantities,
       count(*) FILTER (product_name LIKE ' %') AS leading_space_names
FROM raw_sales
