-- The values that silver supplies, per date.
-- uses: record_readings
SELECT
    scrape_date,
    count(*) AS silver_rows,
    count(*) - count(read_price) AS price_from_mrp,
    count(*) - count(read_mrp) AS mrp_from_price,
    count(*) - count(nullif(number_of_reviews, 'null')) AS reviews_defaulted,
    count(*) - count(nullif(bought_last_month, 'null')) AS bought_defaulted,
    count(*) - count(nullif(image_url, 'null')) AS image_defaulted,
    count(*) FILTER (reviews = 0 AND nullif(rating, 'null') IS NULL) AS rating_defaulted,
    count(*) FILTER (reviews = 0 AND list_bool_or(missing_stars)) AS stars_defaulted
FROM record_readings
WHERE reason IS NULL
GROUP BY scrape_date
