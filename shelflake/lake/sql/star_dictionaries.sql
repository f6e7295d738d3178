-- Each well-formed star dictionary in the data with its five values as text, five stars first.
WITH texts AS (
    SELECT star_rating_percentage FROM raw_listings
    UNION
    SELECT star_rating_percentage FROM legacy_listings
),
entries AS (
    SELECT
        star_rating_percentage,
        regexp_extract_all(star_rating_percentage, $$(\w+)['"]?\s*:\s*('[^']*'|"[^"]*"|[\w.]+)$$, 1)
            AS keys,
        regexp_extract_all(star_rating_percentage, $$(\w+)['"]?\s*:\s*('[^']*'|"[^"]*"|[\w.]+)$$, 2)
            AS literals
    FROM texts
    WHERE regexp_full_match(
        regexp_replace(
            star_rating_percentage, $$\s*('[^'\n]*'|"[^"\n]*"|\d+\.?\d*|None)\s*$$, '@', 'g'
        ),
        '\s*\{(@:@,)*(@:@)?\s*\}\s*'
    )
)
SELECT
    star_rating_percentage,
    [
        trim(
            nullif(list_reverse(literals)[list_position(list_reverse(keys), star)], 'None'), $$'"$$
        )
        FOR star IN ['5', '4', '3', '2', '1']
    ] AS star_texts
FROM entries
