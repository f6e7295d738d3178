-- The leftmost amount of each unit in each offer's title.
-- uses: product_monthly_offers
SELECT
    category,
    title,
    scrape_month,
    unit,
    try_cast(regexp_extract(
        translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(?:^|[^a-z0-9.,])(\d+(?:\.\d+)?) ?' || unit || '(?:[^a-z0-9]|$)',
        1
    ) AS DOUBLE) AS amount,
    price / nullif(amount, 0) AS price_per_unit
FROM (
    SELECT *, unnest(['cm', 'inch', 'l', 'w', 'mah', 'gb', 'kg', 'hz', 'hours']) AS unit
    FROM product_monthly_offers
)
WHERE amount IS NOT NULL
