-- The Kaplan-Meier curve of the months for which each category's newcomers stay listed.
-- uses: product_monthly_offers
WITH lives AS (
    SELECT
        category,
        (date_diff('month', min(scrape_month), max(scrape_month)) + 1)::INTEGER AS months,
        max(scrape_month) < max(max(scrape_month)) OVER (PARTITION BY category) AS has_left
    FROM product_monthly_offers
    GROUP BY category, title
    QUALIFY min(scrape_month) > min(min(scrape_month)) OVER (PARTITION BY category)
),
steps AS (
    SELECT
        category,
        months_listed,
        count(*) FILTER (months > months_listed OR has_left) AS at_risk,
        count(*) FILTER (months = months_listed AND has_left) AS delisted
    FROM (SELECT DISTINCT category, months AS months_listed FROM lives WHERE has_left)
    JOIN lives USING (category)
    WHERE months >= months_listed
    GROUP BY ALL
)
SELECT
    *,
    product(1 - delisted / at_risk) OVER (PARTITION BY category ORDER BY months_listed) AS survival
FROM steps
