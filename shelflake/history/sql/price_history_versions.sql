-- The runs of consecutive offers with equal price and list price.
-- uses: product_monthly_offers
WITH islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY category, title ORDER BY scrape_month)
        - row_number() OVER (PARTITION BY category, title, price, mrp ORDER BY scrape_month)
            AS island
    FROM product_monthly_offers
),
versions AS (
    SELECT category, title, price, mrp, min(scrape_month) AS valid_from, count(*)::INTEGER AS offers
    FROM islands
    GROUP BY category, title, price, mrp, island
)
SELECT
    category,
    title,
    (row_number() OVER life)::INTEGER AS version_no,
    price,
    mrp,
    valid_from,
    lead(valid_from) OVER life AS valid_to,
    valid_to IS NULL AS is_current,
    offers
FROM versions
WINDOW life AS (PARTITION BY category, title ORDER BY valid_from)
