WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
positions AS (
    SELECT kind, id, len(words) AS n_words, unnest(range(len(words))) AS position,
        unnest(list_transform(range(len(words)), lambda i: words[i + 1 : i + 10])) AS ahead
    FROM split
),
windows AS (
    SELECT DISTINCT id AS item_id, ahead AS words
    FROM positions
    WHERE kind = 'item' AND len(ahead) = least(n_words, 10)
),
hits AS (
    SELECT id, item_id, unnest(range(position, position + len(words))) AS position
    FROM positions
    JOIN windows ON ahead[1] = words[1] AND ahead[1 : len(words)] = words
    WHERE kind = 'document'
),
found AS (
    SELECT id, count(DISTINCT position) AS n_hit,
        list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hits
    GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split
LEFT JOIN found USING (id)
WHERE kind = 'document'
