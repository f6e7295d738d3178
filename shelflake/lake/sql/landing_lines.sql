-- The fields of every record of the eligible landing files. Line 1 is a file's header.
WITH tokens AS (
    SELECT
        file_path,
        unnest(cells) AS cell,
        generate_subscripts(cells, 1) AS cell_no
    FROM (
        SELECT
            file_path,
            regexp_extract_all(
                ltrim(file_text, chr(65279)), '("(?:[^"]|"")*(?:"|$))?[^,\n]*?(?:,|\r?\n|\r?$)'
            ) || if(regexp_matches(file_text, ',$'), [''], []) AS cells
        FROM landing_files
        WHERE regexp_full_match(file_path, 'data/[^/]*\.csv')
    )
),
parts AS (
    SELECT
        *,
        regexp_extract(
            cell, '(?s)^(?:"((?:[^"]|"")*)(?:"|$))?(.*?)(,|\r?\n|\r|)$',
            ['quoted', 'plain', 'ending']
        ) AS part
    FROM tokens
),
placed AS (
    SELECT
        *,
        count(*) FILTER (part.ending <> ',') OVER (
            PARTITION BY file_path ORDER BY cell_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS ended_lines
    FROM parts
)
SELECT
    file_path,
    row_number() OVER (PARTITION BY file_path ORDER BY ended_lines) AS line_no,
    list(replace(part.quoted, '""', '"') || part.plain ORDER BY cell_no) AS fields
FROM placed
GROUP BY file_path, ended_lines
HAVING count(*) > 1 OR any_value(cell <> part.ending)
