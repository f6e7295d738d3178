-- The records of the landing files with the expected header, bound to columns by name.
-- uses: landing_lines, landing_headers
SELECT
    file_path,
    len(fields) AS field_count,
    nullif(fields[list_position(header, 'Title')], '') AS title,
    nullif(fields[list_position(header, 'Number_of_Reviews')], '') AS number_of_reviews,
    nullif(fields[list_position(header, 'Rating')], '') AS rating,
    nullif(fields[list_position(header, 'Bought_Last_Month')], '') AS bought_last_month,
    nullif(fields[list_position(header, 'Price_After_Discount')], '') AS price_after_discount,
    nullif(fields[list_position(header, 'MRP')], '') AS mrp,
    nullif(fields[list_position(header, 'Image_URL')], '') AS image_url,
    nullif(fields[list_position(header, 'Star_Rating_Percentage')], '') AS star_rating_percentage,
    nullif(fields[list_position(header, 'Category')], '') AS category,
    nullif(fields[list_position(header, 'Product_ID')], '') AS product_id,
    nullif(fields[list_position(header, 'TIMESTAMP')], '') AS run_timestamp,
    CASE
        WHEN strftime(try_strptime(run_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            = run_timestamp AND run_timestamp >= '0001'
        THEN try_cast(run_timestamp[:10] AS DATE)
    END AS scrape_date
FROM landing_lines
JOIN landing_headers USING (file_path)
WHERE is_expected AND line_no > 1
