-- The first five mart rows, newest date first.
-- uses: gold_dashboard_mart
SELECT *
FROM gold_dashboard_mart
ORDER BY scrape_date DESC, COLUMNS(* EXCLUDE (scrape_date)) NULLS LAST
LIMIT 5
