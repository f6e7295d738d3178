-- Each current offer against its product's earlier offers.
-- uses: current_offers, product_monthly_offers
SELECT
    offer.category,
    offer.title,
    offer.price,
    count(past.price)::INTEGER AS earlier_offers,
    min(past.price) AS lowest_price,
    max(past.price) AS highest_price,
    first(past.scrape_month ORDER BY past.price, past.scrape_month DESC) AS lowest_month,
    avg((past.price > offer.price)::INTEGER) AS dearer_share,
    CASE sign(offer.price - lowest_price)
        WHEN -1 THEN 'record_low' WHEN 0 THEN 'equal_low' WHEN 1 THEN 'seen_cheaper' ELSE 'new'
    END AS verdict
FROM current_offers AS offer
LEFT JOIN product_monthly_offers AS past
    ON past.category = offer.category AND past.title = offer.title
    AND past.scrape_month < offer.scrape_month
GROUP BY offer.category, offer.title, offer.price
