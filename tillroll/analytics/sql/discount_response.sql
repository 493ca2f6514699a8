WITH lines AS (FROM ($staged_warehouse) WHERE discount_pct BETWEEN 0 AND 100),
fits AS (
    SELECT category,
           regr_intercept(quantity, discount_pct) AS base_units,
           regr_slope(quantity, discount_pct) AS units_per_point
    FROM lines
    GROUP BY category
    HAVING count(*) >= 30 AND count(DISTINCT discount_pct) > 1
)
SELECT lines.category, count(*) AS row_count, base_units, units_per_point,
       sqrt(avg((quantity - base_units - units_per_point * discount_pct) ** 2)) AS residual_sd
FROM lines LEFT JOIN fits ON fits.category IS NOT DISTINCT FROM lines.category
GROUP BY ALL
