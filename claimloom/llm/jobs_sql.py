"""Brute-force DuckDB SQL implementations of the exact-duplicate and near-duplicate reports."""

EXACT_DUPLICATES = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = keep_id AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))"""

NEAR_DUPLICATES = r"""
    WITH RECURSIVE split AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    sets AS MATERIALIZED (
        SELECT DISTINCT doc_id, unnest([
            array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))
        ]) AS shingle
        FROM split WHERE len(words) > 0),
    sizes AS MATERIALIZED (SELECT doc_id, count(*) AS n FROM sets GROUP BY doc_id),
    links AS MATERIALIZED (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM sets a JOIN sets b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 75 * (a.n + b.n - common)),
    reach (doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION
        SELECT doc_id, other FROM reach JOIN links ON one = reached)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(reached) AS component_id,
        doc_id = min(reached) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""
