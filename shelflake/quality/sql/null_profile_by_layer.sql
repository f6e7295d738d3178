-- Nulls and missing-value markers per layer and column.
-- uses: bronze_listings, silver_listings, gold_dashboard_mart
WITH wide AS (
    SELECT 'bronze' AS layer, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, 'null'))]
        FROM bronze_listings
    )
    UNION ALL BY NAME
    SELECT 'silver' AS layer, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, 'null'))]
        FROM silver_listings
    )
    UNION ALL BY NAME
    SELECT 'gold' AS layer, * FROM (
        SELECT [count(*), count(COLUMNS(*)), count(nullif(COLUMNS(*)::VARCHAR, 'null'))]
        FROM gold_dashboard_mart
    )
)
SELECT
    layer,
    column_name,
    counts[1] AS row_count,
    counts[1] - counts[2] AS null_count,
    counts[2] - counts[3] AS string_null_count
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (layer)) INTO NAME column_name VALUE counts)
