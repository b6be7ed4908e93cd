-- Groups of documents connected by a Jaccard similarity of 80 percent on pairs of words, from all pairs of documents.
WITH RECURSIVE
    split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ),
    placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
    paired AS (SELECT *, lead(word, 1, '') OVER (PARTITION BY doc_id ORDER BY place) AS next_word FROM placed),
    shingles AS (SELECT DISTINCT doc_id, word, next_word FROM paired WHERE next_word <> '' OR n = 1),
    sizes AS (SELECT doc_id, count(*) AS n_shingles FROM shingles GROUP BY doc_id),
    shared AS (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
        FROM shingles AS a JOIN shingles AS b USING (word, next_word)
        GROUP BY one, other
    ),
    links AS (
        SELECT one, other
        FROM shared JOIN sizes AS a ON a.doc_id = one JOIN sizes AS b ON b.doc_id = other
        WHERE 100 * common >= 80 * (a.n_shingles + b.n_shingles - common)
    ),
    reachable (doc_id, node) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON one = node
    )
SELECT doc_id, coalesce(any_value(n_shingles), 0) AS n_shingles, min(node) AS component_id, min(node) = doc_id AS kept
FROM reachable LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
