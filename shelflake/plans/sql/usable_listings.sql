-- The silver rows with a category and a price, under the offers' column names.
-- uses: silver_arrivals
SELECT
    category,
    title,
    date_trunc('month', scrape_date)::DATE AS scrape_month,
    scrape_date,
    price_after_discount::DOUBLE AS price,
    mrp::DOUBLE AS mrp,
    number_of_reviews AS reviews,
    rating,
    bought_last_month AS bought,
    run_timestamp,
    arrived_at
FROM silver_arrivals
WHERE category IS NOT NULL AND price_after_discount > 0
