-- The words in at least one twentieth of a category's listings.
-- uses: silver_listings
SELECT category, word, listings, count(*) / listings AS title_share
FROM (
    SELECT
        category,
        count(*) OVER (PARTITION BY category) AS listings,
        unnest(list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'))) AS word
    FROM silver_listings
    WHERE category IS NOT NULL
)
GROUP BY category, word, listings
HAVING 20 * count(*) >= listings
