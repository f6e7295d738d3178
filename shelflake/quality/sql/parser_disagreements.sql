-- The texts that the silver rules and the legacy rules read differently.
-- uses: value_readings, legacy_readings
SELECT
    column_name,
    raw_text,
    silver_value,
    CASE column_name WHEN 'rating' THEN as_rating WHEN 'bought_last_month' THEN as_bought
        ELSE as_money END
        AS legacy_value,
    count(*) AS row_count
FROM value_readings
JOIN legacy_readings USING (raw_text)
WHERE column_name <> 'number_of_reviews' AND raw_text <> ''
    AND silver_value IS DISTINCT FROM legacy_value
GROUP BY ALL
