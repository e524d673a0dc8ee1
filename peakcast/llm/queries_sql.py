"""DuckDB equivalents of the reports that can be expressed in SQL. The queries read the corpus tables as views."""

EXACT_COPY_GROUPS = r"""
WITH normal AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(content) AS text_sha256
FROM normal
WINDOW same AS (PARTITION BY content)
"""

# Brute-force comparison of all pairs that share a shingle; only suitable for small tables.
NEAR_COPY_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id,
           concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text, lead(word, 3) OVER text,
                     lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 4, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n_shingles
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), verdicts AS (
    SELECT part, quality, toxic,
           IF(len(words) < 200, 'A', '') || IF(100 * len(list_distinct(words)) < 50 * len(words), 'B', '')
           || IF(100 * len(regexp_extract_all(content, '[A-Z]')) > 2 * length(content), 'C', '')
           || IF(regexp_matches(content, '[#$%&*|]'), 'D', '')
           || IF(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '') AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), kinds AS (
    SELECT *, count(*) AS n FROM verdicts GROUP BY ALL
), orders AS (
    SELECT '' AS filter_order
    UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) letters(letter)
    WHERE NOT contains(filter_order, letter)
), fates AS (
    SELECT *, contains(failed, filter_order[step]) AS fails,
           NOT regexp_matches(failed, '[_' || left(filter_order, step - 1) || ']') AS arrives
    FROM kinds, orders, range(1, 6) steps(step)
    WHERE length(filter_order) = 5
), figures AS (
    SELECT part, filter_order, step::INT AS step, sum(IF(arrives AND NOT fails, n, 0))::BIGINT AS kept,
           sum(IF(arrives AND fails, n, 0))::BIGINT AS removed,
           sum(IF(fails AND NOT arrives, n, 0))::BIGINT AS redundant,
           sum(IF(fails AND length(failed) = 1, n, 0))::BIGINT AS unique_fails,
           sum(IF(arrives AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
           sum(IF(arrives AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY ALL
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley, filter_order[step] AS filter
FROM figures
"""

# Brute-force comparison of all pairs; only suitable for small tables.
NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""
