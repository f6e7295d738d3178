-- The offers of the newest month.
-- uses: product_monthly_offers
SELECT *
FROM product_monthly_offers
QUALIFY scrape_month = max(scrape_month) OVER ()
