-- Each landing file's status, record counts and original.
-- uses: landing_headers, landing_records
WITH checked AS (
    SELECT
        landing_files.*,
        CASE
            WHEN NOT regexp_full_match(file_path, 'data/[^/]*\.csv') THEN 'ignored'
            WHEN header IS NULL THEN 'empty'
            WHEN is_expected THEN 'ok'
            ELSE 'bad_header'
        END AS status
    FROM landing_files
    LEFT JOIN landing_headers USING (file_path)
),
counted AS (
    SELECT
        file_path,
        count(field_count) AS records,
        count(*) FILTER (field_count <> 11) AS ragged_records,
        count(scrape_date) AS loadable_records
    FROM checked
    LEFT JOIN landing_records USING (file_path)
    WHERE status = 'ok'
    GROUP BY file_path
)
SELECT
    file_path,
    status,
    records,
    ragged_records,
    loadable_records,
    CASE WHEN status = 'ok' THEN nullif(
        first(file_path) OVER (PARTITION BY status, file_text ORDER BY modified_at, file_path),
        file_path
    ) END AS copy_of
FROM checked
LEFT JOIN counted USING (file_path)
