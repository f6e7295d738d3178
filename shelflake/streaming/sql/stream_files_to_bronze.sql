-- The dated records of all landing files.
-- uses: landing_records
SELECT * EXCLUDE (field_count)
FROM landing_records
WHERE scrape_date IS NOT NULL
