-- The older exports, typed by the legacy rules.
-- uses: legacy_readings, star_dictionaries
SELECT
    export_file,
    nullif(nullif(product_id, ''), 'null') AS product_id,
    nullif(nullif(title, ''), 'null') AS title,
    CASE
        WHEN coalesce(number_of_reviews, '') IN ('', 'null') THEN 0
        ELSE try_cast(trunc(try_cast(
            regexp_extract(
                replace(number_of_reviews, ',', ''), '^\s*([+-]?(\d+\.?\d*|\.\d+))\s*$', 1
            )
            AS DECIMAL(38, 18)
        )) AS BIGINT)
    END AS number_of_reviews,
    (SELECT as_rating FROM legacy_readings WHERE raw_text = export.rating) AS rating,
    nullif(nullif(bought_last_month, ''), 'null') AS bought_last_month,
    (SELECT as_money FROM legacy_readings WHERE raw_text = export.price_after_discount)
        AS price_after_discount,
    (SELECT as_money FROM legacy_readings WHERE raw_text = export.mrp) AS mrp,
    nullif(nullif(image_url, ''), 'null') AS image_url,
    star_texts[1] AS "5_star_percentage",
    star_texts[2] AS "4_star_percentage",
    star_texts[3] AS "3_star_percentage",
    star_texts[4] AS "2_star_percentage",
    star_texts[5] AS "1_star_percentage",
    (
        SELECT as_bought
        FROM legacy_readings
        WHERE raw_text IS NOT DISTINCT FROM export.bought_last_month
    )
        AS bought_last_month_numeric
FROM legacy_listings AS export
LEFT JOIN star_dictionaries USING (star_rating_percentage)
