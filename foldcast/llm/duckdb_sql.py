"""Brute-force DuckDB SQL versions of the corpus queries, used as reference results in tests."""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

URL_VERDICTS = f"""
WITH rules(host, path, action) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), urls AS (
    SELECT page_id,
           {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, u.host, u.path, r.host || r.path AS rule, coalesce(action, 'allow') AS verdict
FROM urls u
LEFT JOIN rules r ON ends_with('.' || u.host, '.' || r.host) AND starts_with(u.path, r.path)
QUALIFY row_number() OVER (
    PARTITION BY page_id ORDER BY length(rule) DESC, length(r.host) DESC
) = 1
"""

_COMPONENTS = """
reached(id, other) AS (
    SELECT id, id FROM nodes
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON reached.other = links.id
), components AS (
    SELECT id, min(other) AS component_id FROM reached GROUP BY id
)"""

EMBEDDING_DUPLICATE_GROUPS = f"""
WITH RECURSIVE nodes AS (
    SELECT vec_id AS id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS MATERIALIZED (
    SELECT * FROM nodes
    WHERE len(list_filter(vector, lambda x: isfinite(x))) = len(vector)
      AND len(list_filter(vector, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.id, b.id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND a.id != b.id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
), {_COMPONENTS}
SELECT id AS vec_id, (SELECT count(*) FROM links WHERE links.id = c.id) AS n_links,
       component_id, id = component_id AS kept
FROM components c
"""

TEXT_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id AS id,
           regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT id,
           concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
    FROM (SELECT id, len(words) AS n, unnest(words) AS word, unnest(range(n)) AS place FROM split)
    WINDOW text AS (PARTITION BY id ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= n
), nodes AS MATERIALIZED (
    SELECT id, count(shingle) AS n_shingles FROM split LEFT JOIN shingles USING (id) GROUP BY id
), shared AS (
    SELECT a.id, b.id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.id != b.id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.id, other
    FROM shared JOIN nodes a ON a.id = shared.id JOIN nodes b ON b.id = other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), {_COMPONENTS}
SELECT id AS doc_id, n_shingles, component_id, id = component_id AS kept
FROM nodes JOIN components USING (id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id != first_id AS revisits
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(revisits, 'revisit', 'response') AS record_type,
       if(revisits, first_id, NULL) AS refers_to
FROM payloads
"""
