-- The rated offers that no other of the category beats.
-- uses: rated_offers
SELECT *
FROM rated_offers AS offer
WHERE NOT EXISTS (
    SELECT 1
    FROM rated_offers
    WHERE category = offer.category
        AND price <= offer.price AND rating >= offer.rating AND reviews >= offer.reviews
        AND (price < offer.price OR rating > offer.rating OR reviews > offer.reviews)
)
