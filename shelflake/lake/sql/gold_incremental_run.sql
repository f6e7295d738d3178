-- The mart rows after gold's mark, and the mark that they lead to.
-- uses: gold_dashboard_mart, stored_marks
SELECT *, max(scrape_date) OVER () AS new_mark
FROM gold_dashboard_mart
WHERE scrape_date > (SELECT last_date FROM stored_marks WHERE layer = 'gold')
