-- The distinct bronze rows.
-- uses: bronze_listings
SELECT DISTINCT * FROM bronze_listings
