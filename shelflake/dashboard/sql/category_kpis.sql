-- Headline figures per category and date.
-- uses: gold_dashboard_mart
SELECT
    product_category,
    scrape_date,
    count(*) AS listings,
    min(current_price::DOUBLE) AS min_price,
    median(current_price::DOUBLE) AS median_price,
    avg(current_price::DOUBLE) AS avg_price,
    max(current_price::DOUBLE) AS max_price,
    count(*) FILTER (discount_amount > 0) / count(*) AS discounted_share,
    avg(avg_rating) FILTER (total_reviews > 0) AS avg_rating,
    sum(coalesce(last_month_sales, 0))::BIGINT AS units_bought
FROM gold_dashboard_mart
WHERE product_category IS NOT NULL
GROUP BY product_category, scrape_date
