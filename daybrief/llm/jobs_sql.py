"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase


def _ascii_lower_sql(expr: str) -> str:
    return f"translate(coalesce({expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept, text_sha256
FROM (SELECT doc_id, sha256({_ascii_lower_sql("text")}) AS text_sha256 FROM documents)
WINDOW same AS (PARTITION BY text_sha256)
"""

NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[first + 1 : first + 5], ' ')
        FOR first IN range(greatest(len(words) - 4, sign(len(words))))
    ]) AS shingles
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS words FROM documents)
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id AS source, other.doc_id AS target FROM entries one JOIN entries other USING (shingle)
    GROUP BY source, target, one.size, other.size HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS source FROM sets UNION SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, len(shingles) AS n_shingles, min(source) AS component_id, doc_id = component_id AS kept
FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2
"""
