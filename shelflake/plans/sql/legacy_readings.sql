-- What each legacy rule reads from every text in the data that one of them is applied to.
WITH texts AS (
    SELECT unnest([rating, bought_last_month, price_after_discount, mrp]) AS raw_text
    FROM raw_listings
    UNION
    SELECT unnest([rating, bought_last_month, price_after_discount, mrp]) FROM legacy_listings
)
SELECT
    raw_text,
    nullif(try_cast(regexp_extract(raw_text, '[\d.]+') AS DOUBLE), 'inf') AS as_rating,
    nullif(try_cast(regexp_extract(
        replace(replace(replace(raw_text, 'â‚¹', ''), '₹', ''), ',', ''), '^\s*([+-]?[\d.]+)\s*$', 1
    ) AS DOUBLE), 'inf') AS as_money,
    CASE
        WHEN regexp_matches(raw_text, '^\s*\d') THEN try_cast(trunc(
            try_cast(regexp_extract(raw_text, '\d+(\.\d+)?') AS DECIMAL(32, 12))
            * if(regexp_matches(raw_text, '^\s*\d+(\.\d+)?[kK]'), 1000, 1)
        ) AS BIGINT)
        ELSE 0
    END AS as_bought
FROM texts
