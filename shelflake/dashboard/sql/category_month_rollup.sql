-- Offers, titles, purchases and revenue at four levels.
-- uses: product_monthly_offers
SELECT
    CASE
        WHEN category IS NULL THEN if(scrape_month IS NULL, 'all', 'month')
        ELSE if(scrape_month IS NULL, 'category', 'category_month')
    END AS grain,
    category,
    scrape_month,
    count(*) AS offers,
    count(DISTINCT title) AS titles,
    sum(coalesce(bought, 0))::BIGINT AS units_bought,
    sum(coalesce(bought, 0) * price) AS revenue
FROM product_monthly_offers
GROUP BY CUBE (category, scrape_month)
HAVING count(*) > 0
