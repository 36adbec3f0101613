"""DuckDB equivalents of the corpus queries, limited to the columns that SQL can express."""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x20\x09-\x0D]+')"""

WORD_MODEL_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append({_WORDS}, '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known,
    (SELECT sum(n)::BIGINT FROM counts) AS train_tokens,
    sum(log10((coalesce(n, 0) + 1) / (SELECT sum(n) + count(*) + 1 FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id, held_out
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

URL_RULE_MATCHES = """
WITH parts AS (
    SELECT page_id,
        lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, max_by(r.host || r.path, length(r.host || r.path)) AS rule
FROM parts p LEFT JOIN url_rules r
    ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
"""

SOURCE_SIZES = f"""
SELECT doc_id, len({_WORDS}) AS size, sum(size) OVER (PARTITION BY source)::BIGINT AS source_size
FROM documents
"""

EMBEDDING_LINK_COUNTS = """
WITH vectors AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x != 0]) > 0
), links AS (
    SELECT a.vec_id, count(*) AS n
    FROM vectors a JOIN vectors b
        ON a.vec_id != b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.9
    GROUP BY a.vec_id
)
SELECT vec_id, coalesce(n, 0) AS n_links FROM embeddings LEFT JOIN links USING (vec_id)
"""
