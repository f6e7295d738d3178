-- The work waiting for silver and gold.
-- uses: bronze_listings, silver_listings, stored_marks
WITH sources AS (
    SELECT 'silver' AS layer, scrape_date FROM bronze_listings
    UNION ALL
    SELECT 'gold', scrape_date FROM silver_listings
)
SELECT
    stored_marks.layer,
    last_date,
    count(scrape_date) AS pending_rows,
    count(DISTINCT scrape_date) AS pending_dates,
    count(scrape_date) > 0 AS has_work,
    greatest(last_date, (SELECT max(scrape_date) FROM silver_listings)) AS next_mark
FROM stored_marks
LEFT JOIN sources ON sources.layer = stored_marks.layer AND scrape_date > last_date
GROUP BY stored_marks.layer, last_date
