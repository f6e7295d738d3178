-- Silver under dashboard names, with discount measures.
-- uses: silver_listings
SELECT
    product_name,
    mrp,
    price_after_discount AS current_price,
    mrp - price_after_discount AS discount_amount,
    discount_amount::DOUBLE / nullif(mrp, 0)::DOUBLE AS discount_percentage,
    bought_last_month AS last_month_sales,
    number_of_reviews AS total_reviews,
    rating AS avg_rating,
    "5_star_percentage" AS five_star_percentage,
    "4_star_percentage" AS four_star_percentage,
    "3_star_percentage" AS three_star_percentage,
    "2_star_percentage" AS two_star_percentage,
    "1_star_percentage" AS one_star_percentage,
    category AS product_category,
    image_url AS image,
    scrape_date
FROM silver_listings
