-- The ten deepest distinct discounts per category in the newest snapshot.
-- uses: gold_latest_view
SELECT
    product_category,
    (row_number() OVER (
        PARTITION BY product_category
        ORDER BY discount_percentage DESC, current_price, product_name, mrp DESC
    ))::INTEGER AS place,
    product_name, mrp, current_price, discount_amount, discount_percentage
FROM (
    SELECT DISTINCT product_category, product_name, mrp, current_price, discount_amount,
        discount_percentage
    FROM gold_latest_view
    WHERE product_category IS NOT NULL AND current_price > 0 AND mrp > current_price
)
QUALIFY place <= 10
