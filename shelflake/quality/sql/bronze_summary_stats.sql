-- Summary statistics of bronze's text columns.
-- uses: bronze_listings
WITH cells AS (
    SELECT
        column_name,
        cell,
        try_cast(regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DOUBLE) AS number
    FROM bronze_listings
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (scrape_date))))
)
SELECT
    column_name,
    count(cell) AS value_count,
    count(number) AS numeric_count,
    avg(number) AS mean,
    stddev_samp(number) AS stddev,
    min(cell) AS min_value,
    max(cell) AS max_value
FROM (SELECT column_name FROM (DESCRIBE SELECT * EXCLUDE (scrape_date) FROM bronze_listings))
LEFT JOIN cells USING (column_name)
GROUP BY column_name
