WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), passages AS (
    SELECT id AS item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[nth:nth + 9], ' ') FOR nth IN range(1, greatest(len(words) - 8, 2))])
               AS passage
    FROM texts WHERE is_item AND len(words) > 0
), windows AS (
    SELECT id AS doc_id, size, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[nth:nth + size - 1], ' ') FOR nth IN range(1, len(words) - size + 2)])
               AS passage
    FROM texts JOIN (SELECT DISTINCT size FROM passages) ON size <= len(words) WHERE NOT is_item
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS item_ids
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word_no
          FROM windows JOIN passages USING (size, passage))
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.doc_id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits ON hits.doc_id = id WHERE NOT is_item
