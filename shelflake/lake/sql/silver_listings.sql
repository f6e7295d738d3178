-- The cleaned and typed listings.
-- uses: silver_arrivals
SELECT * EXCLUDE (source_file, arrived_at)
FROM silver_arrivals
