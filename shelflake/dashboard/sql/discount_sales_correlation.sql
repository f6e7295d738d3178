-- The regression of log purchases on the discount, per category.
-- uses: product_monthly_offers
SELECT
    category,
    count(*) AS offers,
    if(count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(y, x), NULL) AS correlation,
    if(count(DISTINCT x) > 1, if(count(DISTINCT y) > 1, regr_slope(y, x), 0), NULL) AS slope,
    if(count(DISTINCT x) > 1, regr_intercept(y, x), NULL) AS intercept
FROM (
    SELECT category, (mrp - price) / mrp AS x, ln(bought) AS y
    FROM product_monthly_offers
    WHERE bought > 0 AND mrp >= price
)
GROUP BY category
