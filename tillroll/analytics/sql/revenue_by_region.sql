SELECT region, sum(revenue_clean::DECIMAL(28, 2))::DOUBLE AS revenue
FROM zone_sales
GROUP BY ALL
ORDER BY revenue DESC NULLS LAST
