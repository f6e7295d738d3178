-- Offers with a list price above, and a price not below, the medians of the six months before.
-- uses: product_monthly_offers
SELECT
    category,
    title,
    offer.scrape_month,
    offer.price,
    offer.mrp,
    median(earlier.price) AS usual_price,
    median(earlier.mrp) AS usual_mrp,
    (offer.mrp - offer.price) / offer.mrp AS advertised_discount,
    (usual_price - offer.price) / usual_price AS real_discount
FROM product_monthly_offers AS offer
JOIN product_monthly_offers AS earlier USING (category, title)
WHERE date_diff('month', earlier.scrape_month, offer.scrape_month) BETWEEN 1 AND 6
GROUP BY category, title, offer.scrape_month, offer.price, offer.mrp
HAVING count(*) >= 3 AND offer.mrp > greatest(usual_mrp, offer.price) AND offer.price >= usual_price
