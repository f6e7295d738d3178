-- By comparing all titles of a category: the pairs that share four fifths of their words.
-- uses: product_monthly_offers
WITH products AS (
    SELECT category, title, list_distinct(regexp_extract_all(lower(title), '[\p{L}\p{M}\p{Nd}]+'))
        AS words
    FROM product_monthly_offers
    GROUP BY category, title
),
pairs AS (
    SELECT
        a.category,
        a.title AS title_a,
        b.title AS title_b,
        len(list_intersect(a.words, b.words)) AS in_both,
        len(a.words) + len(b.words) - in_both AS in_either
    FROM products AS a
    JOIN products AS b ON a.category = b.category AND a.title < b.title
)
SELECT category, title_a, title_b, in_both / in_either AS similarity
FROM pairs
WHERE in_both > 0 AND 5 * in_both >= 4 * in_either
