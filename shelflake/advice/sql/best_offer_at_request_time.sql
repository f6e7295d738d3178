-- The best offer for each request in the last month crawled before it.
-- uses: product_monthly_offers, request_limits
WITH dated AS (
    SELECT
        *,
        (
            SELECT max(scrape_month) FROM product_monthly_offers
            WHERE category = request.category AND scrape_month < date_trunc('month', requested_at)
        ) AS scrape_month
    FROM request_limits AS request
),
chosen AS (
    SELECT request_id, dated.category, dated.scrape_month, title, price
    FROM dated
    LEFT JOIN product_monthly_offers AS offer
        ON offer.category = dated.category AND offer.scrape_month = dated.scrape_month
        AND price <= budget AND reviews > 0 AND rating BETWEEN min_rating AND 5
    QUALIFY row_number() OVER (
        PARTITION BY request_id ORDER BY rating DESC, reviews DESC, price, title
    ) = 1
)
SELECT request_id, chosen.scrape_month, chosen.title, chosen.price, later.price AS next_price
FROM chosen
LEFT JOIN product_monthly_offers AS later
    ON later.category = chosen.category AND later.title = chosen.title
    AND later.scrape_month = chosen.scrape_month + INTERVAL 1 MONTH
