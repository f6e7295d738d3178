-- The columns and sizes of the two registered tables and of the view.
-- uses: silver_listings, gold_dashboard_mart, gold_latest_view
WITH objects AS (
    SELECT 'products_silver' AS object_name, 'table' AS object_kind, column_name, column_type,
        (SELECT count(*) FROM silver_listings) AS row_count
    FROM (DESCRIBE SELECT * FROM silver_listings)
    UNION ALL
    SELECT 'products_gold', 'table', column_name, column_type,
        (SELECT count(*) FROM gold_dashboard_mart)
    FROM (DESCRIBE SELECT * FROM gold_dashboard_mart)
    UNION ALL
    SELECT 'products_gold_latest', 'view', column_name, column_type,
        (SELECT count(*) FROM gold_latest_view)
    FROM (DESCRIBE SELECT * FROM gold_latest_view)
)
SELECT
    object_name,
    column_name,
    object_kind,
    CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
        ELSE lower(column_type) END
        AS data_type,
    object_kind = 'table' AND column_name = 'scrape_date' AS is_partition,
    row_count
FROM objects
