-- Eligible files against the ledger.
WITH paths AS (
    SELECT
        file_path,
        CASE
            WHEN files.file_path IS NULL THEN 'gone'
            WHEN ingest_ledger.file_path IS NULL THEN 'new'
            ELSE 'loaded'
        END AS status,
        strlen(file_text) AS size_bytes
    FROM (SELECT * FROM landing_files WHERE regexp_full_match(file_path, 'data/[^/]*\.csv'))
        AS files
    FULL JOIN ingest_ledger USING (file_path)
)
SELECT
    *,
    if(status = 'new', row_number() OVER (PARTITION BY status ORDER BY file_path), NULL)
        AS load_order
FROM paths
