-- The result positions per category and month, and those that show a product a further time.
-- uses: bronze_listings
WITH placements AS (
    SELECT DISTINCT
        category,
        date_trunc('month', scrape_date)::DATE AS scrape_month,
        run_timestamp,
        title,
        try_cast(product_id AS INTEGER) AS position
    FROM bronze_listings
    WHERE title <> 'null' AND category <> 'null' AND regexp_full_match(product_id, '[0-9]{1,9}')
)
SELECT
    category,
    scrape_month,
    count(*) AS placements,
    count(*) - count(DISTINCT (run_timestamp, title)) AS repeats,
    repeats / count(*) AS repeat_share
FROM placements
GROUP BY category, scrape_month
