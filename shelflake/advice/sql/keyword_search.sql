-- The five most reviewed current offers that hold all words of each request.
-- uses: current_offers
SELECT
    request_id,
    (row_number() OVER (
        PARTITION BY request_id ORDER BY reviews DESC NULLS LAST, price, title, offer.category
    ))::INTEGER AS place,
    offer.category,
    title,
    price,
    reviews,
    count(*) OVER (PARTITION BY request_id) AS matches
FROM (
    SELECT *, regexp_extract_all(lower(keywords), '[\p{L}\p{M}\p{Nd}]+') AS wanted
    FROM shopper_requests
) AS request
JOIN (
    SELECT *, unnest(held) AS word
    FROM (
        SELECT *, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+')) AS held
        FROM current_offers
    )
) AS offer ON word = wanted[1]
WHERE coalesce(request.category = offer.category, true) AND list_has_all(held, wanted)
QUALIFY place <= 5
