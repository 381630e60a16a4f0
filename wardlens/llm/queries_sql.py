"""Brute-force DuckDB reference SQL for the corpus query outputs that have exact expected values."""

EMBEDDING_GROUPS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reachable(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reachable.vec_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reachable GROUP BY vec_id
"""

URL_RULES_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path,
       arg_max(rules.host || rules.path, length(rules.host || rules.path)) AS rule,
       arg_max(verdict, length(rules.host || rules.path)) AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
GROUP BY ALL
"""

SOURCE_SIZES_SQL = r"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size FROM documents
)
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size FROM sized
"""
