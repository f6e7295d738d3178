-- The silver rows after silver's mark, and the mark that they lead to.
-- uses: silver_listings, stored_marks
SELECT *, max(scrape_date) OVER () AS new_mark
FROM silver_listings
WHERE scrape_date > (SELECT last_date FROM stored_marks WHERE layer = 'silver')
