-- The ten most bought offers per category and month.
-- uses: product_monthly_offers
SELECT
    category,
    scrape_month,
    (row_number() OVER (
        PARTITION BY category, scrape_month ORDER BY bought DESC, reviews DESC NULLS LAST, title
    ))::INTEGER AS place,
    title,
    price,
    bought,
    bought / sum(bought) OVER (PARTITION BY category, scrape_month) AS bought_share
FROM product_monthly_offers
WHERE bought > 0
QUALIFY place <= 10
