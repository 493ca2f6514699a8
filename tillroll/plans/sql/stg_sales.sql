SELECT * EXCLUDE (order_month, processed_at, job_version), processed_at, job_version
FROM ($staged_warehouse)
