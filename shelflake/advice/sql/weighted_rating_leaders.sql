-- The ten best scores per category, with fifty reviews' worth of the category mean mixed in.
-- uses: rated_offers
SELECT
    category,
    (row_number() OVER (
        PARTITION BY category ORDER BY round(score, 9) DESC, reviews DESC, title
    ))::INTEGER
        AS place,
    title, price, rating, reviews, score
FROM (
    SELECT
        *,
        (reviews * rating + 50 * avg(rating) OVER (PARTITION BY category)) / (reviews::BIGINT + 50)
            AS score
    FROM rated_offers
)
QUALIFY place <= 10
