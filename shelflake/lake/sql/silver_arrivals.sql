-- The silver rows, each with the delivery that brought it.
-- uses: record_readings
SELECT
    source_file,
    arrived_at,
    title,
    reviews AS number_of_reviews,
    coalesce(nullif(image_url, 'null'), 'https://img.example.com/placeholder.png') AS image_url,
    nullif(category, 'null') AS category,
    run_timestamp,
    scrape_date,
    if(reviews = 0 AND missing_stars[1], 0, read_stars[1]) AS "5_star_percentage",
    if(reviews = 0 AND missing_stars[2], 0, read_stars[2]) AS "4_star_percentage",
    if(reviews = 0 AND missing_stars[3], 0, read_stars[3]) AS "3_star_percentage",
    if(reviews = 0 AND missing_stars[4], 0, read_stars[4]) AS "2_star_percentage",
    if(reviews = 0 AND missing_stars[5], 0, read_stars[5]) AS "1_star_percentage",
    if(nullif(bought_last_month, 'null') IS NULL, 0, read_bought) AS bought_last_month,
    if(nullif(rating, 'null') IS NULL AND reviews = 0, 0, read_rating) AS rating,
    coalesce(read_price, read_mrp) AS price_after_discount,
    coalesce(read_mrp, read_price) AS mrp,
    array_to_string(string_split(title, ' ')[:5], ' ') AS product_name
FROM record_readings
WHERE reason IS NULL
