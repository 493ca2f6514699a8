-- Each known customer's rows of "staged" with the customer's cohort and the row's age in it.
SELECT *,
       min(order_month) OVER (PARTITION BY customer_id) AS cohort_month,
       date_diff('month', cohort_month, order_month) AS months_since_first
FROM staged
WHERE customer_id <> 'ANONYMOUS'
