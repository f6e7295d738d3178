-- Each date of the mart before and after the later deliveries.
-- uses: silver_arrivals
WITH dates AS (
    SELECT
        scrape_date,
        count(*) FILTER (arrived_at < TIMESTAMP '2025-12-06 12:00:00') AS rows_before,
        count(*) AS rows_after,
        sum(price_after_discount::DOUBLE) AS price_total
    FROM silver_arrivals
    GROUP BY scrape_date
)
SELECT
    scrape_date,
    CASE rows_before WHEN 0 THEN 'added' WHEN rows_after THEN 'untouched' ELSE 'rebuilt' END
        AS action,
    rows_before,
    rows_after,
    price_total
FROM dates
