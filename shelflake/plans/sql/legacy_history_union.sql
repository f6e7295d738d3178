-- Crawl records and export records in one table, with rupee signs repaired.
SELECT * REPLACE (
    replace(price_after_discount, 'â‚¹', '₹') AS price_after_discount,
    replace(mrp, 'â‚¹', '₹') AS mrp
)
FROM (
    SELECT 'crawl' AS origin, * EXCLUDE (arrived_at) FROM raw_listings
    UNION ALL BY NAME
    SELECT 'legacy' AS origin, * RENAME (export_file AS source_file) FROM legacy_listings
)
