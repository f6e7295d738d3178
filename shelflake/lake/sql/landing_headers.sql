-- The header of every eligible landing file that has one, and whether it is the expected one.
-- uses: landing_lines
SELECT
    file_path,
    fields AS header,
    list_sort(fields) = list_sort([
        'Title', 'Number_of_Reviews', 'Rating', 'Bought_Last_Month', 'Price_After_Discount', 'MRP',
        'Image_URL', 'Star_Rating_Percentage', 'Category', 'Product_ID', 'TIMESTAMP'
    ]) AS is_expected
FROM landing_lines
WHERE line_no = 1
