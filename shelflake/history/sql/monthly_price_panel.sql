-- Every month of each product's life with its newest offer so far.
-- uses: product_monthly_offers
WITH months AS (
    SELECT
        category,
        title,
        unnest(generate_series(min(scrape_month), max(scrape_month), INTERVAL 1 MONTH))::DATE
            AS scrape_month
    FROM product_monthly_offers
    GROUP BY category, title
)
SELECT
    months.*,
    price,
    mrp,
    months.scrape_month = offer.scrape_month AS observed,
    date_diff('month', offer.scrape_month, months.scrape_month)::INTEGER AS months_stale
FROM months
ASOF JOIN product_monthly_offers AS offer USING (category, title, scrape_month)
