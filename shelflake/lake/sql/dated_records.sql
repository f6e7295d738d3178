-- Every raw record with its scrape date, which is null where the run timestamp is unusable.
SELECT
    *,
    CASE
        WHEN strftime(try_strptime(run_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            = run_timestamp AND run_timestamp >= '0001'
        THEN try_cast(run_timestamp[:10] AS DATE)
    END AS scrape_date
FROM raw_listings
