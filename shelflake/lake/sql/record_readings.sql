-- Every raw record with the numbers that the silver rules read from it, before any is filled in.
-- uses: dated_records, star_dictionaries
WITH texts AS (
    SELECT
        *,
        regexp_extract(replace(number_of_reviews, ',', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1)
            AS reviews_text,
        regexp_extract(bought_last_month, '(\d+\.?\d*)K', 1) AS thousands_text,
        nullif(try_cast(regexp_replace(price_after_discount, '[^0-9.]', '', 'g') AS DOUBLE), 'inf')
            AS wide_price,
        nullif(try_cast(regexp_replace(mrp, '[^0-9.]', '', 'g') AS DOUBLE), 'inf') AS wide_mrp
    FROM dated_records
    LEFT JOIN star_dictionaries USING (star_rating_percentage)
)
SELECT
    *,
    try_cast(trunc(try_cast(reviews_text AS DECIMAL(38, 18))) AS INTEGER) AS read_reviews,
    CASE
        WHEN thousands_text <> ''
        THEN try_cast(trunc(try_cast(thousands_text AS DECIMAL(30, 18)) * 1000) AS INTEGER)
        ELSE try_cast(regexp_extract(bought_last_month, '\d+') AS INTEGER)
    END AS read_bought,
    round(try_cast(regexp_extract(rating, '\d+(\.\d+)?') AS DECIMAL(38, 24)), 1)::DOUBLE
        AS read_rating,
    try_cast(wide_price AS FLOAT) AS read_price,
    try_cast(wide_mrp AS FLOAT) AS read_mrp,
    [
        try_cast(regexp_extract(replace(star, '%', ''), '^\s*([+-]?[\d.]+)\s*$', 1) AS FLOAT)
        FOR star IN star_texts
    ] AS read_stars,
    [coalesce(star_texts[place], 'null') = 'null' FOR place IN [1, 2, 3, 4, 5]] AS missing_stars,
    CASE
        WHEN scrape_date IS NULL THEN 'bad_timestamp'
        WHEN nullif(title, 'null') IS NULL THEN 'missing_title'
        WHEN read_price IS NULL AND read_mrp IS NULL THEN 'missing_price'
    END AS reason,
    if(nullif(number_of_reviews, 'null') IS NULL, 0, read_reviews) AS reviews
FROM texts
