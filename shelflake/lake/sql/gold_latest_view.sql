-- The mart's rows of its newest scrape date.
-- uses: gold_dashboard_mart
SELECT *
FROM gold_dashboard_mart
QUALIFY scrape_date = max(scrape_date) OVER ()
