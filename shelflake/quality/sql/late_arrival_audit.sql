-- The deliveries dated on or before the mark of the midnight before they arrived.
-- uses: dated_records
WITH deliveries AS (
    SELECT source_file, arrived_at, scrape_date, count(*) AS missed_rows
    FROM dated_records
    WHERE scrape_date IS NOT NULL
    GROUP BY ALL
),
marked AS (
    SELECT
        *,
        (SELECT max(scrape_date) FROM deliveries WHERE arrived_at::DATE < this.arrived_at::DATE)
            AS prior_mark,
        arrived_at > min(arrived_at) OVER (PARTITION BY source_file) AS redelivered
    FROM deliveries AS this
)
SELECT
    source_file, arrived_at, scrape_date, prior_mark,
    (prior_mark - scrape_date)::INTEGER AS days_behind, missed_rows, redelivered
FROM marked
WHERE scrape_date <= prior_mark
