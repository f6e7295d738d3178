-- The final running figures per category and date.
-- uses: gold_dashboard_mart
SELECT
    product_category,
    scrape_date,
    count(*) AS listings,
    count(*) FILTER (discount_amount > 0) AS discounted_listings,
    min(current_price::DOUBLE) AS min_price,
    avg(current_price::DOUBLE) AS avg_price,
    max(current_price::DOUBLE) AS max_price,
    sum(coalesce(last_month_sales, 0))::BIGINT AS units_bought
FROM gold_dashboard_mart
WHERE product_category IS NOT NULL
GROUP BY product_category, scrape_date
