"""Reference DuckDB queries for the corpus reports expressible in SQL, used by tests to validate the Spark results."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)
_ALNUM_WORDS = r"regexp_extract_all(lower(text), '[\pL\pN\pM]+')"


def _shingles_sql(
    key_cols: str, table: str, words_expr: str, n_shingles: str = "len(w) - 4"
) -> str:
    return f"""
    SELECT DISTINCT {key_cols}, unnest([concat_ws(' ', w[i + 1], w[i + 2], w[i + 3], w[i + 4], w[i + 5])
                                     FOR i IN range({n_shingles})]) AS shingle
    FROM (SELECT *, {words_expr} AS w FROM {table})"""


BENCHMARK_LEAKS = f"""
WITH held AS ({_shingles_sql("doc_id", "documents", _ALNUM_WORDS)}),
sought AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, text) AS size
    FROM ({_shingles_sql("item_id, text", "benchmark", _ALNUM_WORDS)})
),
leaks AS (
    SELECT doc_id, count(*) / size AS containment FROM held JOIN sought USING (shingle)
    GROUP BY doc_id, item_id, text, size HAVING 100 * count(*) >= 80 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE shingles AS ({_shingles_sql("doc_id", "documents", _LOWER_WORDS, "greatest(len(w) - 4, sign(len(w)))")}),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, target) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, coalesce(max(size), 0) AS n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM reached LEFT JOIN (SELECT DISTINCT doc_id, size FROM sized) USING (doc_id) GROUP BY doc_id
"""
