WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT row_id, len(words) AS n_words, unnest(words) AS word,
        generate_subscripts(words, 1) AS place
    FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT row_id, string_agg(word, ' ') OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM words QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS MATERIALIZED (
    SELECT row_id, count(*) AS size FROM shingles GROUP BY row_id
), common AS (
    SELECT x.row_id AS a, y.row_id AS b, count(*) AS shared
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.row_id = a JOIN sizes y ON y.row_id = b
    WHERE 100 * shared >= 75 * (x.size + y.size - shared)
), reached AS (
    SELECT row_id, doc_id AS other FROM texts
    UNION
    SELECT b, other FROM reached JOIN links ON a = row_id
)
SELECT doc_id, coalesce(size, 0) AS n_shingles, min(other) AS component_id
FROM texts JOIN reached USING (row_id) LEFT JOIN sizes USING (row_id)
GROUP BY row_id, doc_id, size
