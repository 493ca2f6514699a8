-- Rows, revenue and the nulls in each tested column, for the three marts of "staged".
SELECT 'mart_sales_by_region' AS mart, count(*) AS row_count,
       sum(total_revenue::DECIMAL(28, 2))::DOUBLE AS revenue,
       ['month', 'region', 'total_revenue'] AS tested,
       [count(*) - count(month), count(*) - count(region), count(*) - count(total_revenue)] AS gaps
FROM ($sales_by_region)
UNION ALL
SELECT 'mart_product_performance', count(*), sum(total_revenue::DECIMAL(28, 2))::DOUBLE,
       ['product_name'], [count(*) - count(product_name)]
FROM ($product_performance)
UNION ALL
SELECT 'mart_customer_cohorts', count(*), sum(cohort_revenue::DECIMAL(28, 2))::DOUBLE,
       ['cohort_month'], [count(*) - count(cohort_month)]
FROM ($customer_cohorts)
