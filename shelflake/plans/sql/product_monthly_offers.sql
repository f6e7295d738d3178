-- The preferred listing of each product and month.
-- uses: usable_listings
SELECT * EXCLUDE (run_timestamp, arrived_at)
FROM usable_listings
QUALIFY row_number() OVER (
    PARTITION BY category, title, scrape_month
    ORDER BY run_timestamp DESC, price, mrp DESC, reviews DESC NULLS LAST, rating DESC NULLS LAST,
        bought DESC NULLS LAST
) = 1
