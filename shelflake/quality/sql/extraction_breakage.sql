-- Each file's missing share per field, against that of all other files.
WITH files AS (
    SELECT source_file, column_name, count(*) AS row_count, row_count - count(nullif(cell, 'null'))
        AS absent
    FROM raw_listings
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        title, number_of_reviews, rating, bought_last_month, price_after_discount, mrp, image_url
    ))
    GROUP BY source_file, column_name
),
others AS (
    SELECT
        *,
        sum(row_count) OVER (PARTITION BY column_name) - row_count AS other_rows,
        sum(absent) OVER (PARTITION BY column_name) - absent AS other_absent
    FROM files
)
SELECT
    source_file,
    column_name,
    row_count,
    absent / row_count AS missing_share,
    other_absent / nullif(other_rows, 0) AS usual_share,
    10 * absent * other_rows > (10 * other_absent + 3 * other_rows) * row_count AS broken
FROM others
