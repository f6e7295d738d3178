-- The raw records that have a scrape date.
-- uses: dated_records
SELECT * EXCLUDE (source_file, arrived_at)
FROM dated_records
WHERE scrape_date IS NOT NULL
