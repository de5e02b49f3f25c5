WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, coalesce(crc32(doc_id::VARCHAR) % 10 = 0, false) AS held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), tokens AS MATERIALIZED (
    SELECT number, doc_id, held_out, unnest(list_append(regexp_extract_all(text, '[^\x20\x09-\x0D]+'), '')) AS token
    FROM texts
), counts AS (
    SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(times), 0)::BIGINT AS total, count(*) AS types FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, total AS train_tokens,
    sum(log10((coalesce(times, 0) + 0.1) / (total + 0.1 * (types + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals GROUP BY number, doc_id, held_out, total
