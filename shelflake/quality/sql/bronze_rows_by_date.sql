-- Bronze rows and runs per date.
-- uses: bronze_listings
SELECT
    scrape_date,
    count(*) AS row_count,
    count(DISTINCT run_timestamp) AS runs,
    (SELECT count(*) FROM bronze_listings) AS total_rows
FROM bronze_listings
GROUP BY scrape_date
