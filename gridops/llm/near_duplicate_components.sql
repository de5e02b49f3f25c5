WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS number, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT number, concat_ws(
        ' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards, lead(word, 3) OVER onwards) AS shingle
    FROM (SELECT number, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
    WINDOW onwards AS (PARTITION BY number ORDER BY place)
    QUALIFY place = 0 OR lead(word, 3) OVER onwards IS NOT NULL
), members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY number) AS size FROM shingles
), links AS MATERIALIZED (
    SELECT a.number AS a, b.number AS b FROM members AS a JOIN members AS b USING (shingle)
    GROUP BY a.number, b.number, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
), reached (number, other_id) AS (
    SELECT number, doc_id FROM texts
    UNION
    SELECT b, other_id FROM reached JOIN links ON a = number
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE shingles.number = texts.number) AS n_shingles,
    (SELECT min(other_id) FROM reached WHERE reached.number = texts.number) AS component_id
FROM texts
