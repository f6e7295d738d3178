-- The distinct bronze rows, and how often each was there.
-- uses: bronze_listings
SELECT *, count(*) AS copies
FROM bronze_listings
GROUP BY ALL
