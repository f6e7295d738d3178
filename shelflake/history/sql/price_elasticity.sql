-- Per category, the line through the origin of log purchase changes on log price changes.
-- uses: product_monthly_offers
WITH moves AS (
    SELECT
        category,
        price / lag(price) OVER timeline AS factor,
        ln(factor) AS x,
        ln(bought / lag(bought) OVER timeline) AS y
    FROM product_monthly_offers
    WHERE bought > 0
    WINDOW timeline AS (PARTITION BY category, title ORDER BY scrape_month)
    QUALIFY factor <> 1 AND factor BETWEEN 0.5 AND 2
),
slopes AS (
    SELECT category, sum(x * y) / sum(x * x) AS elasticity FROM moves GROUP BY category
)
SELECT
    category,
    count(*) AS price_changes,
    elasticity,
    sqrt(sum(pow(y - elasticity * x, 2)) / nullif(count(*) - 1, 0) / sum(x * x)) AS standard_error
FROM moves
JOIN slopes USING (category)
GROUP BY category, elasticity
