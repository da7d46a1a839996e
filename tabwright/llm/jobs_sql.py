"""Brute-force DuckDB reference queries that define the expected output of the corpus jobs."""

NEAREST_EMBEDDINGS = """
    WITH codes AS (
        SELECT vec_id, len(embedding) AS width,
            array_to_string(list_transform(embedding, lambda x: (x > 0)::INT), '')::BIT AS code
        FROM embeddings
        WHERE len(embedding) > 0
            AND len(list_filter(embedding, lambda x: NOT isnan(x))) = len(embedding)
    ), distances AS (
        SELECT q.vec_id AS query_id, c.vec_id AS neighbor_id,
            bit_count(xor(q.code, c.code))::INT AS distance
        FROM codes q JOIN codes c ON q.width = c.width AND q.vec_id <> c.vec_id
        WHERE q.vec_id % 20 = 0
    )
    SELECT query_id,
        row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbor_id)::INT AS rank,
        neighbor_id, distance
    FROM distances
    QUALIFY rank <= 10
"""

_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS = (
    rf"regexp_extract_all({_LOWER.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+')"
)

SIMILAR_DOCUMENTS = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id, {_WORDS} AS words FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(greatest(len(words) - 3, 1)), lambda i: array_to_string(words[i + 1:i + 4], ' ')
        )) AS shingle
        FROM split WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n
        FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
        GROUP BY ALL
    ), links AS (
        SELECT a, b FROM shared JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
        WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)
    ), reached AS (
        SELECT doc_id, doc_id AS other FROM documents
        UNION
        SELECT doc_id, b FROM reached JOIN links ON other = a
    )
    SELECT doc_id, n AS n_shingles, min(other) AS component_id,
        (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
    FROM sizes JOIN reached USING (doc_id)
    GROUP BY doc_id, n
"""

# The columns of document_likelihoods that do not depend on the neural network.
UNIGRAM_LIKELIHOODS = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (FROM held_out_ids) AS held_out,
            unnest(list_append({_WORDS}, ' ')) AS token
        FROM documents
    ), counts AS (
        SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
    ), totals AS (
        SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
    )
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.5::DOUBLE) / (n + 0.5::DOUBLE * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, n
"""

# Expected output of page_verdicts for pages that declare no alias.
RULE_VERDICTS = f"""
    WITH rules (domain, prefix, action) AS (VALUES
        ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
        ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    ), parts AS (
        SELECT page_id,
            {_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(action, 'allow') AS verdict
    FROM parts LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""
