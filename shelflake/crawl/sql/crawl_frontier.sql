-- Nineteen result pages for each distinct category.
SELECT
    category,
    page_no::INTEGER AS page_no,
    'https://shop.example/s?k=' || category || if(page_no = 1, '', '&page=' || page_no) AS url
FROM (SELECT category, unnest(range(1, 20)) AS page_no FROM crawl_categories GROUP BY category)
