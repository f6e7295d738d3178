-- The dated records of the landing files that the ledger does not list.
-- uses: landing_records
SELECT * EXCLUDE (field_count)
FROM landing_records
ANTI JOIN ingest_ledger USING (file_path)
WHERE scrape_date IS NOT NULL
