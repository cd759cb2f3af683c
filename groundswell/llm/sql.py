"""Brute-force DuckDB reference implementations of some of the queries in ``queries``."""


def _build_tokenize_sql(
    table: str, key_column: str, pattern: str, text_expr: str
) -> str:
    return f"SELECT {key_column}, regexp_extract_all({text_expr}, '{pattern}') AS words FROM {table}"


_TEXT_EXPR = "coalesce(text, '')"
_LOWERCASE_TEXT_EXPR = f"translate({_TEXT_EXPR}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_ALPHANUMERIC_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS ({_build_tokenize_sql("documents", "doc_id", _ALPHANUMERIC_PATTERN, _LOWERCASE_TEXT_EXPR)}),
items AS ({_build_tokenize_sql("benchmark", "item_id", _ALPHANUMERIC_PATTERN, _LOWERCASE_TEXT_EXPR)}),
patterns AS (
    SELECT item_id, size, unnest([array_to_string(words[i : i + size - 1], ' ')
                                  FOR i IN range(1, len(words) - size + 2)]) AS pattern
    FROM (SELECT *, least(len(words), 10) AS size FROM items WHERE len(words) > 0)),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first,
           unnest([array_to_string(words[i : i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)]) AS pattern
    FROM docs, (SELECT DISTINCT size FROM patterns)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(first, first + size)) AS word
    FROM runs JOIN patterns USING (pattern))
SELECT doc_id, any_value(n_words) AS n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id"""

NEAR_DUPLICATE_COMPONENTS_SQL = f"""
WITH RECURSIVE docs AS ({_build_tokenize_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, _LOWERCASE_TEXT_EXPR)}),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM docs WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared >= 85 * (x.size + y.size - shared)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON reached = a)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id FROM reach JOIN sizes USING (doc_id) GROUP BY ALL"""

REPEATED_PASSAGES_SQL = f"""
WITH docs AS ({_build_tokenize_sql("documents", "doc_id", _NON_WHITESPACE_PATTERN, _TEXT_EXPR)}),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - 11)) AS first,
           unnest([array_to_string(words[i : i + 12], ' ') FOR i IN range(1, len(words) - 11)]) AS run
    FROM docs),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(first, first + 13)) AS place
    FROM (SELECT * FROM runs QUALIFY doc_id > min(doc_id) OVER (PARTITION BY run))),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS rest
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(rest, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)"""

HAMMING_NEIGHBOURS_SQL = """
WITH codes AS (
    SELECT vec_id, array_to_string([CASE WHEN x > 0 AND NOT isnan(x) THEN 1 ELSE 0 END FOR x IN embedding], '') AS code
    FROM embeddings WHERE len(embedding) > 0)
SELECT q.vec_id AS query_id, r.vec_id AS neighbour_id, hamming(q.code, r.code) AS distance,
       row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS rank
FROM codes q, codes r
WHERE q.vec_id % 100 = 0
QUALIFY rank <= 10"""
