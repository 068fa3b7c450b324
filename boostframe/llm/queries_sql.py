"""DuckDB SQL reference queries for some of the corpus jobs."""

TEXTS_WITHOUT_BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, line_no, line, trim(translate(line, chr(9) || chr(13), '  ')) AS wording
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
), boilerplate AS (
    SELECT counted.source, wording
    FROM (SELECT source, wording, count(DISTINCT doc_id) AS pages FROM lines WHERE wording != '' GROUP BY ALL) counted
    JOIN (SELECT source, count(*) AS site_pages FROM documents GROUP BY ALL) sites
        ON counted.source IS NOT DISTINCT FROM sites.source
    WHERE pages >= 3 AND 100 * pages > site_pages
), rewritten AS (
    SELECT doc_id, count(boilerplate.wording) AS n_dropped,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (boilerplate.wording IS NULL), '') AS text
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.wording = boilerplate.wording
    GROUP BY doc_id
)
SELECT doc_id, source, rewritten.text, coalesce(n_dropped, 0) AS n_dropped
FROM documents LEFT JOIN rewritten USING (doc_id)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector)::BIGINT AS score
    FROM vectors asked JOIN vectors other ON asked.vec_id != other.vec_id WHERE asked.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""
