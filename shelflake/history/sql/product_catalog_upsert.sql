-- Each product's preferred listing of all time.
-- uses: usable_listings
SELECT
    category,
    title,
    min(scrape_date) OVER (PARTITION BY category, title) AS first_seen,
    max(scrape_date) OVER (PARTITION BY category, title) AS last_seen,
    price, mrp, reviews, rating, bought
FROM usable_listings
QUALIFY row_number() OVER (
    PARTITION BY category, title
    ORDER BY run_timestamp DESC, price, mrp DESC, reviews DESC NULLS LAST, rating DESC NULLS LAST,
        bought DESC NULLS LAST
) = 1
