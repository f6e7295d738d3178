-- The raw records that do not reach silver.
-- uses: record_readings
SELECT
    if(reason = 'bad_timestamp', 'bronze', 'silver') AS layer,
    reason, source_file, arrived_at, title, number_of_reviews, rating, bought_last_month,
    price_after_discount, mrp, image_url, star_rating_percentage, category, product_id,
    run_timestamp
FROM record_readings
WHERE reason IS NOT NULL
