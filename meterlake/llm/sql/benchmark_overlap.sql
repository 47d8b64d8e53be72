WITH worded AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
),
windows AS (
    SELECT item_id, least(len(words), 13) AS width,
        unnest([words[i:i + 12] FOR i IN range(1, greatest(len(words) - 11, 2))]) AS passage
    FROM worded WHERE doc_id IS NULL AND len(words) > 0
),
passages AS (
    SELECT doc_id, start, ahead[:width] AS passage
    FROM (
        SELECT doc_id, start, list(word) OVER (
            PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        ) AS ahead
        FROM (
            SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM worded
        )
        WHERE doc_id IS NOT NULL
    )
    JOIN (SELECT DISTINCT width FROM windows) ON width <= len(ahead)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS places, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS place
        FROM passages JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(places, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN hits USING (doc_id)
WHERE doc_id IS NOT NULL
