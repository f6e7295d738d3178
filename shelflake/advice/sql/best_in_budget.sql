-- The three best current offers for each request.
-- uses: current_offers, request_limits
SELECT
    request_id,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY rating DESC, reviews DESC, price, title
    ))::INTEGER
        AS place,
    title, price, rating, reviews
FROM request_limits
JOIN current_offers USING (category)
WHERE price <= budget AND reviews > 0 AND rating BETWEEN min_rating AND 5
QUALIFY place <= 3
