-- Each title with the least title, and the number of titles, that shared photos lead to.
-- uses: silver_listings
WITH RECURSIVE photos AS (
    SELECT DISTINCT title, image_url
    FROM silver_listings
    WHERE image_url NOT IN ('', 'https://img.example.com/placeholder.png')
),
reach (title, reached) AS (
    SELECT DISTINCT title, title FROM silver_listings
    UNION
    SELECT reach.title, sharing.title
    FROM reach
    JOIN photos ON photos.title = reach.reached
    JOIN photos AS sharing ON sharing.image_url = photos.image_url
)
SELECT title, min(reached) AS cluster_title, count(*) AS cluster_size
FROM reach
GROUP BY title
