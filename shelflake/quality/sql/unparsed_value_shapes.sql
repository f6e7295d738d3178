-- The shapes of the values that silver reads no number from.
-- uses: value_readings
SELECT
    column_name,
    regexp_replace(raw_text, '\d+', '9', 'g') AS shape,
    count(*) AS value_count,
    min(raw_text) AS example,
    min(scrape_date) AS first_date,
    max(scrape_date) AS last_date
FROM value_readings
WHERE stored_value IS NULL
GROUP BY ALL
