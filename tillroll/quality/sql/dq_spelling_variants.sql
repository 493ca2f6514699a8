WITH spellings AS (
    SELECT column_name, spelling, count(*) AS row_count
    FROM (SELECT product_name, category, region, payment_mode FROM ($staged_warehouse))
    UNPIVOT (spelling FOR column_name IN (product_name, category, region, payment_mode))
    GROUP BY ALL
)
SELECT *,
       first_value(spelling) OVER same_name AS usual_spelling,
       first_value(row_count) OVER same_name AS usual_rows
FROM spellings
WINDOW same_name AS (
    PARTITION BY column_name, lower(trim(regexp_replace(spelling, '[ \t\r\n\xa0]+', ' ', 'g'), ' '))
    ORDER BY row_count DESC, spelling
)
QUALIFY spelling <> usual_spelling
