-- Each category's months with offers, and the one before each.
-- uses: product_monthly_offers
SELECT
    category,
    scrape_month,
    lag(scrape_month) OVER (PARTITION BY category ORDER BY scrape_month) AS previous_crawl
FROM product_monthly_offers
GROUP BY category, scrape_month
