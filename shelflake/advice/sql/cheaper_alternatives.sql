-- Each rated offer's best alternative from half its price up to just below it.
-- uses: rated_offers
SELECT
    offer.category,
    offer.title,
    offer.price,
    offer.rating,
    other.title AS alternative_title,
    other.price AS alternative_price,
    other.rating AS alternative_rating,
    offer.price - other.price AS saving
FROM rated_offers AS offer
LEFT JOIN rated_offers AS other
    ON other.category = offer.category AND other.rating >= offer.rating
    AND other.price < offer.price AND 2 * other.price >= offer.price
QUALIFY row_number() OVER (
    PARTITION BY offer.category, offer.title ORDER BY other.rating DESC, other.price, other.title
) = 1
