-- The type that each column of each eligible landing file has by its values.
-- uses: landing_lines, landing_headers
WITH names AS (
    SELECT file_path, generate_subscripts(header, 1)::INTEGER AS column_no, unnest(header)
        AS column_name
    FROM landing_headers
),
cells AS (
    SELECT names.*, line_no, trim(nullif(nullif(fields[column_no], ''), 'null'), ' ') AS cell
    FROM names
    LEFT JOIN landing_lines ON landing_lines.file_path = names.file_path AND line_no > 1
)
SELECT
    file_path,
    column_no,
    column_name,
    CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN count(try_cast(regexp_extract(cell, '^[+-]?\d+$') AS BIGINT)) = count(cell)
            THEN 'bigint'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
            THEN 'double'
        ELSE 'string'
    END AS inferred_type,
    count(cell) AS value_count,
    count(line_no) - count(cell) AS missing_count
FROM cells
GROUP BY file_path, column_no, column_name
