-- The offers far outside the quartiles of their category and month.
-- uses: product_monthly_offers
SELECT
    category,
    title,
    scrape_month,
    price,
    quantile_cont(price, 0.25) OVER market AS q1,
    quantile_cont(price, 0.75) OVER market AS q3,
    CASE WHEN price < q1 / 5 THEN 'low' WHEN price > q3 * 5 THEN 'high' END AS side
FROM product_monthly_offers
WINDOW market AS (PARTITION BY category, scrape_month)
QUALIFY side IS NOT NULL
