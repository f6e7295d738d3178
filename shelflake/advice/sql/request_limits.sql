-- The requests, with infinite limits where they set none.
SELECT * REPLACE (
    if(NOT isnan(budget), budget, 'inf') AS budget,
    if(NOT isnan(min_rating), min_rating, '-inf') AS min_rating
)
FROM shopper_requests
