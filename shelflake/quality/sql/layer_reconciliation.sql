-- Row counts per source file and layer.
-- uses: dated_records, silver_arrivals
SELECT
    source_file,
    deliveries,
    raw_rows,
    bronze_rows,
    coalesce(kept, 0) AS silver_rows,
    coalesce(kept, 0) AS gold_rows,
    (raw_rows - gold_rows) / raw_rows AS loss_share,
    coalesce(prices, 0) AS price_total
FROM (
    SELECT source_file, count(DISTINCT arrived_at) AS deliveries, count(*) AS raw_rows,
        count(scrape_date) AS bronze_rows
    FROM dated_records
    GROUP BY source_file
)
LEFT JOIN (
    SELECT source_file, count(*) AS kept, sum(price_after_discount::DOUBLE) AS prices
    FROM silver_arrivals
    GROUP BY source_file
) USING (source_file)
