-- Each offer whose price differs from that of the nearest earlier one.
-- uses: product_monthly_offers
SELECT
    offer.category,
    offer.title,
    offer.scrape_month,
    earlier.scrape_month AS previous_month,
    earlier.price AS previous_price,
    offer.price,
    offer.price - earlier.price AS change_amount,
    change_amount / earlier.price AS change_share
FROM product_monthly_offers AS offer
ASOF JOIN product_monthly_offers AS earlier
    ON offer.category = earlier.category AND offer.title = earlier.title
    AND offer.scrape_month > earlier.scrape_month
WHERE offer.price <> earlier.price
