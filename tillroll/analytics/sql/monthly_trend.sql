SELECT year, month, count(*) AS orders, sum(revenue_clean::DECIMAL(28, 2))::DOUBLE AS revenue
FROM zone_sales
GROUP BY ALL
ORDER BY ALL
