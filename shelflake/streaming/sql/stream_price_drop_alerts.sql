-- The arrivals at least a tenth below the product's lowest earlier price.
-- uses: usable_listings
SELECT
    *,
    min(price) OVER (
        PARTITION BY category, title ORDER BY arrived_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS previous_low
FROM (SELECT category, title, arrived_at, min(price) AS price FROM usable_listings GROUP BY ALL)
QUALIFY 10 * price <= 9 * previous_low
