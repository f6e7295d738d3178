-- Estimated reviews per category, date and star.
-- uses: gold_dashboard_mart
WITH reviewed AS (
    SELECT product_category, scrape_date, total_reviews, [*COLUMNS('_star_percentage')] AS shares
    FROM gold_dashboard_mart
    WHERE product_category IS NOT NULL AND total_reviews > 0
)
SELECT
    product_category,
    scrape_date,
    stars,
    sum(total_reviews * percentage::DOUBLE / 100) AS estimated_reviews,
    estimated_reviews / sum(estimated_reviews) OVER (PARTITION BY product_category, scrape_date)
        AS review_share
FROM (
    SELECT *, unnest([5, 4, 3, 2, 1]) AS stars, unnest(shares) AS percentage
    FROM reviewed
    WHERE list_count(shares) = 5 AND list_sum(shares) > 0
)
GROUP BY product_category, scrape_date, stars
