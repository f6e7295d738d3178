-- Products and purchases per category, month and first title word.
-- uses: product_monthly_offers
SELECT
    category,
    scrape_month,
    lower(regexp_extract(title, '[\p{L}\p{M}\p{Nd}]+')) AS brand,
    count(*) AS products,
    sum(coalesce(bought, 0))::BIGINT AS units_bought,
    products / sum(products) OVER market AS product_share,
    units_bought / nullif(sum(units_bought) OVER market, 0) AS bought_share
FROM product_monthly_offers
GROUP BY category, scrape_month, brand
WINDOW market AS (PARTITION BY category, scrape_month)
