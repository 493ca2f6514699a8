(
    sign($exact_revenue)
    * (((abs($exact_revenue) * 200)::HUGEINT + count(revenue)) // (2 * count(revenue)))
) / 100
