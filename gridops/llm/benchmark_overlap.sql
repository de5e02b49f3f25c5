WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, len(words) AS n_words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), places AS MATERIALIZED (
    SELECT *, list(word) OVER (PARTITION BY number ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT number, is_item, id, n_words, unnest(words) AS word, unnest(range(n_words)) AS place FROM texts)
), windows AS MATERIALIZED (
    SELECT DISTINCT id::VARCHAR AS item, len(ahead) AS size, array_to_string(ahead, ' ') AS passage
    FROM places WHERE is_item AND len(ahead) = least(n_words, 10)
), passages AS MATERIALIZED (
    SELECT number, place, size, array_to_string(ahead[:size], ' ') AS passage
    FROM places, (SELECT DISTINCT size FROM windows) WHERE NOT is_item
), hits AS (
    SELECT number, item, unnest(range(place, place + size)) AS hit FROM passages JOIN windows USING (size, passage)
)
SELECT id AS doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (number) WHERE NOT is_item GROUP BY number, id, n_words
