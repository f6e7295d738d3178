-- The current offers with reviews and a rating from 1 to 5.
-- uses: current_offers
SELECT category, title, price, rating, reviews
FROM current_offers
WHERE reviews > 0 AND rating BETWEEN 1 AND 5
