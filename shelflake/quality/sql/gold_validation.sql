-- The mart's rule failures per date.
-- uses: gold_dashboard_mart
WITH mart AS (
    SELECT *, [*COLUMNS('_star_percentage')] AS stars FROM gold_dashboard_mart
),
failures AS (
    SELECT
        scrape_date,
        count(*) AS checked_rows,
        count(*) FILTER (least(current_price, mrp) <= 0) AS price_positive,
        count(*) FILTER (current_price > mrp) AS price_within_mrp,
        count(*) FILTER (avg_rating < 0 OR avg_rating > 5) AS rating_range,
        count(*) FILTER (list_min(stars) < 0 OR list_max(stars) > 100) AS star_range,
        count(*) FILTER (list_count(stars) BETWEEN 1 AND 4) AS stars_together,
        count(*) FILTER (
            total_reviews > 0 AND list_count(stars) = 5 AND abs(list_sum(stars) - 100) > 3
        )
            AS star_sum,
        count(*) FILTER (
            product_name || product_category || image IS NULL
            OR mrp + current_price + discount_amount + discount_percentage + last_month_sales
                + total_reviews + avg_rating IS NULL
        ) AS required_values
    FROM mart
    GROUP BY scrape_date
)
SELECT scrape_date, rule_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM (
    UNPIVOT failures ON COLUMNS(* EXCLUDE (scrape_date, checked_rows))
    INTO NAME rule_name VALUE failed_rows
)
