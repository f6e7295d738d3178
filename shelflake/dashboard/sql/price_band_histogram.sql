-- The newest snapshot's listings per category and price band.
-- uses: gold_latest_view
SELECT
    product_category,
    band_from,
    count(*) FILTER (current_price >= band_from AND current_price < band_to) AS listings,
    count(*) FILTER (current_price < band_to) / count(*) AS cumulative_share
FROM (
    SELECT
        product_category,
        current_price,
        unnest([0, 500, 1000, 2000, 5000, 10000, 20000, 50000, 100000]) AS band_from,
        unnest([500, 1000, 2000, 5000, 10000, 20000, 50000, 100000, 'inf'::DOUBLE]) AS band_to
    FROM gold_latest_view
    WHERE product_category IS NOT NULL
)
GROUP BY product_category, band_from
