-- The chained geometric mean of the price ratios of matched products.
-- uses: product_monthly_offers, category_crawls
WITH links AS (
    SELECT
        offer.category,
        offer.scrape_month,
        count(earlier.price) AS matched_products,
        coalesce(geomean(offer.price / earlier.price), 1) AS link
    FROM product_monthly_offers AS offer
    JOIN category_crawls USING (category, scrape_month)
    LEFT JOIN product_monthly_offers AS earlier
        ON earlier.category = offer.category AND earlier.title = offer.title
        AND earlier.scrape_month = previous_crawl
    GROUP BY offer.category, offer.scrape_month
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY scrape_month) AS price_index
FROM links
