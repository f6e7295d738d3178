-- The ten greatest climbs in best position per category and month.
-- uses: bronze_listings
WITH positions AS (
    SELECT
        category,
        title,
        date_trunc('month', scrape_date)::DATE AS scrape_month,
        min(product_id::INTEGER) AS best_position
    FROM bronze_listings
    WHERE title <> 'null' AND category <> 'null' AND regexp_full_match(product_id, '\d{1,9}')
    GROUP BY ALL
)
SELECT
    category,
    this.scrape_month,
    (row_number() OVER (
        PARTITION BY category, this.scrape_month
        ORDER BY this.best_position - earlier.best_position, title
    ))::INTEGER AS place,
    title,
    earlier.best_position AS previous_position,
    this.best_position,
    earlier.best_position - this.best_position AS climb
FROM positions AS this
JOIN positions AS earlier USING (category, title)
WHERE earlier.scrape_month = this.scrape_month - INTERVAL 1 MONTH AND climb > 0
QUALIFY place <= 10
