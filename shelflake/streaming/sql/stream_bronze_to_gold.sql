-- Streaming gives the same mart as a batch build.
-- uses: gold_dashboard_mart
SELECT * FROM gold_dashboard_mart
