-- The reviews gained between a product's consecutive sightings with reviews.
-- uses: product_monthly_offers
SELECT
    category,
    title,
    later.scrape_month,
    earlier.scrape_month AS previous_month,
    later.reviews,
    later.reviews - earlier.reviews AS new_reviews,
    new_reviews / date_diff('month', earlier.scrape_month, later.scrape_month) AS reviews_per_month,
    CASE
        WHEN new_reviews < 0 THEN 'fell'
        WHEN reviews_per_month >= 20 AND reviews_per_month >= earlier.reviews THEN 'burst'
        ELSE 'steady'
    END AS trend
FROM product_monthly_offers AS later
JOIN product_monthly_offers AS earlier USING (category, title)
WHERE later.reviews > 0 AND earlier.reviews > 0 AND earlier.scrape_month < later.scrape_month
QUALIFY previous_month = max(previous_month) OVER (PARTITION BY category, title, later.scrape_month)
