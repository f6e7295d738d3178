-- Each month's titles against those of the previous crawl and of all earlier ones.
-- uses: product_monthly_offers
WITH months AS (
    SELECT category, scrape_month, list(title) AS titles
    FROM product_monthly_offers
    GROUP BY ALL
),
compared AS (
    SELECT
        *,
        coalesce(lag(titles) OVER crawls, []) AS previous,
        coalesce(flatten(list(titles) OVER (
            crawls ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        )), [])
            AS earlier
    FROM months
    WINDOW crawls AS (PARTITION BY category ORDER BY scrape_month)
)
SELECT
    category,
    scrape_month,
    len(titles) AS products,
    products - len(list_intersect(titles, earlier)) AS new_products,
    len(list_intersect(titles, previous)) AS kept_products,
    products - new_products - kept_products AS returned_products,
    len(previous) - kept_products AS dropped_products
FROM compared
