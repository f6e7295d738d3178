-- The three best current offers that meet all wishes of each request, with their price verdicts.
-- uses: current_offers, buy_now_signals, request_limits
SELECT
    request_id,
    if(title IS NULL, 0, row_number() OVER (
        PARTITION BY request_id ORDER BY rating DESC, reviews DESC, price, title, offer.category
    ))::INTEGER AS place,
    offer.category, title, price, rating, reviews, verdict
FROM (
    SELECT *, regexp_extract_all(lower(coalesce(keywords, '')), '[\p{L}\p{M}\p{Nd}]+') AS wanted
    FROM request_limits
) AS request
LEFT JOIN (
    SELECT *, regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+') AS held
    FROM current_offers
    JOIN buy_now_signals USING (category, title, price)
    WHERE reviews > 0 AND rating <= 5
) AS offer
    ON coalesce(request.category = offer.category, true)
    AND price <= budget AND rating >= min_rating AND list_has_all(held, wanted)
QUALIFY place <= 3
