-- The pairs of categories with titles in common.
-- uses: product_monthly_offers
WITH products AS (
    SELECT category, title, count(*) OVER (PARTITION BY category) AS titles
    FROM product_monthly_offers
    GROUP BY category, title
)
SELECT
    a.category AS category_a,
    b.category AS category_b,
    a.titles AS titles_a,
    b.titles AS titles_b,
    count(*) AS shared_titles,
    shared_titles / (a.titles + b.titles - shared_titles) AS jaccard
FROM products AS a
JOIN products AS b ON a.title = b.title AND a.category < b.category
GROUP BY a.category, b.category, a.titles, b.titles
