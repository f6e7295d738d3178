-- The listings whose rating lies more than half a star from the mean of their histogram.
-- uses: silver_listings
WITH implied AS (
    SELECT
        *,
        [
            "1_star_percentage", "2_star_percentage", "3_star_percentage", "4_star_percentage",
            "5_star_percentage"
        ]::DOUBLE[] AS shares,
        list_sum([star * shares[star] FOR star IN [1, 2, 3, 4, 5]]) / list_sum(shares)
            AS histogram_rating
    FROM silver_listings
    WHERE number_of_reviews > 0
)
SELECT DISTINCT category, title, run_timestamp, rating, histogram_rating
FROM implied
WHERE list_count(shares) = 5
    AND list_sum(shares) BETWEEN 97 AND 103
    AND round(abs(rating - histogram_rating), 6) > 0.5
