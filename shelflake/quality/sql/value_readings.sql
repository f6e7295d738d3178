-- Every present value of bronze's numeric columns with the number that silver reads from it.
-- uses: record_readings
SELECT *
FROM (
    SELECT
        scrape_date,
        unnest(['number_of_reviews', 'rating', 'bought_last_month', 'price_after_discount', 'mrp'])
            AS column_name,
        unnest([number_of_reviews, rating, bought_last_month, price_after_discount, mrp])
            AS raw_text,
        unnest([read_reviews, read_rating, read_bought, read_price, read_mrp]) AS stored_value,
        unnest([read_reviews, read_rating, read_bought, wide_price, wide_mrp]) AS silver_value
    FROM record_readings
)
WHERE scrape_date IS NOT NULL AND raw_text <> 'null'
