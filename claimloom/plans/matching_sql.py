"""DuckDB SQL for diagnosis matching, using brute-force pairwise similarity scoring."""

from claimloom.functions.text_sql import (
    normalise_text_sql,
    similar_pairs_sql,
    normal_code,
    scored_pairs_sql,
)
from claimloom.sources.exports_sql import (
    CIE_CATALOG,
    NEXT_PATHOLOGIES,
    PATHOLOGIES,
    RAW_CLAIMS,
)

CODED_DIAGNOSES = (
    f"SELECT DISTINCT cie10 AS cie_code, diagnosis AS cie_diagnosis FROM {RAW_CLAIMS}"
)

SPELLING_COUNTS = """(
    SELECT diagnosis AS cie_diagnosis, count(*) AS claim_rows
    FROM claims WHERE diagnosis <> '' GROUP BY ALL)"""

_CATALOG = f"""(
    SELECT id AS pathology_id, code AS pathology_code, name AS pathology_name FROM {PATHOLOGIES})"""

_SCORES = scored_pairs_sql(SPELLING_COUNTS, "cie_diagnosis", _CATALOG, "pathology_name")

_RANKED_CANDIDATES = f"""(
    SELECT *, row_number() OVER (
        PARTITION BY cie_diagnosis ORDER BY similarity DESC, pathology_id)::INT AS candidate_rank
    FROM {_SCORES} QUALIFY similarity > 0)"""

BEST_MATCH_PER_SPELLING = f"(FROM {_RANKED_CANDIDATES} WHERE candidate_rank = 1)"

ASSIGNED_SPELLINGS = f"""(
    FROM {BEST_MATCH_PER_SPELLING} ANTI JOIN rejected_diagnoses USING (cie_diagnosis))"""

PAIR_SCORES = (
    f"SELECT DISTINCT cie_diagnosis, pathology_name, similarity FROM {_SCORES}"
)

BEST_MATCHES = f"""
    SELECT cie_code, cie_diagnosis, pathology_id, pathology_code, pathology_name,
        coalesce(similarity, 0) AS similarity
    FROM ({CODED_DIAGNOSES}) LEFT JOIN {BEST_MATCH_PER_SPELLING} USING (cie_diagnosis)"""

CROSSWALK = f"""
    SELECT m.cie_code, m.pathology_code, m.similarity, p.pathology_name, d.cie_diagnosis
    FROM ({BEST_MATCHES}) m
    JOIN {_CATALOG} p USING (pathology_code)
    JOIN ({CODED_DIAGNOSES}) d USING (cie_code)
    ANTI JOIN rejected_diagnoses r ON r.cie_diagnosis = d.cie_diagnosis"""


def _build_best_match_sql(catalog: str) -> str:
    return f"""(
        FROM {scored_pairs_sql(SPELLING_COUNTS, "cie_diagnosis", catalog, "name")}
        QUALIFY row_number() OVER (PARTITION BY cie_diagnosis ORDER BY similarity DESC, id) = 1
            AND similarity > 0)"""


_OLD_AND_NEW_MATCH_COLUMNS = ", ".join(
    f"""{alias}.id AS {prefix}_pathology_id, {alias}.code AS {prefix}_pathology_code,
        {alias}.name AS {prefix}_pathology_name,
        coalesce({alias}.similarity, 0) AS {prefix}_similarity"""
    for alias, prefix in (("o", "old"), ("n", "new"))
)

CROSSWALK_CHANGES = f"""
    SELECT cie_code, cie_diagnosis,
        CASE WHEN o.id IS NULL THEN 'gained' WHEN n.id IS NULL THEN 'lost'
            WHEN o.id = n.id THEN 'recoded'
            WHEN o.id NOT IN (SELECT id FROM pathologies_next) THEN 'retired'
            ELSE 'moved' END AS change_type,
        {_OLD_AND_NEW_MATCH_COLUMNS}, bookings AS claim_rows
    FROM (SELECT cie10 AS cie_code, diagnosis AS cie_diagnosis, count(*) AS bookings
          FROM {RAW_CLAIMS} GROUP BY ALL)
    ANTI JOIN rejected_diagnoses USING (cie_diagnosis)
    LEFT JOIN {_build_best_match_sql(PATHOLOGIES)} o USING (cie_diagnosis)
    LEFT JOIN {_build_best_match_sql(NEXT_PATHOLOGIES)} n USING (cie_diagnosis)
    WHERE o.id IS DISTINCT FROM n.id OR o.code IS DISTINCT FROM n.code"""

_NORMALIZED_SCORES = scored_pairs_sql(
    f"(SELECT cie_diagnosis, {normalise_text_sql('cie_diagnosis')} AS text FROM {SPELLING_COUNTS})",
    "text",
    f"(SELECT pathology_id, {normalise_text_sql('pathology_name')} AS name FROM {_CATALOG})",
    "name",
)

BEST_NORMALIZED_MATCHES = f"""
    SELECT cie_diagnosis, pathology_id, similarity
    FROM {SPELLING_COUNTS} LEFT JOIN (
        FROM {_NORMALIZED_SCORES}
        QUALIFY similarity >= 80 AND 1 = row_number() OVER (
            PARTITION BY cie_diagnosis ORDER BY similarity DESC, pathology_id)
    ) USING (cie_diagnosis)"""

REVIEW_QUEUE = f"""
    SELECT cie_diagnosis, candidate_rank, pathology_id, pathology_name, similarity, claim_rows,
        verdict
    FROM {_RANKED_CANDIDATES} LEFT JOIN (
        SELECT cie_diagnosis, pathology_name, arg_max(accepted, review_id) AS verdict
        FROM match_reviews WHERE accepted IS NOT NULL GROUP BY ALL
    ) USING (cie_diagnosis, pathology_name)
    WHERE candidate_rank <= 3"""

_CODED_CLAIM_DIAGNOSES = f"""(
    SELECT DISTINCT cie10, diagnosis, {normal_code("cie10")} AS claim_code
    FROM claims WHERE cie10 <> '' AND diagnosis <> '')"""

_OFFICIAL_SCORES = scored_pairs_sql(
    _CODED_CLAIM_DIAGNOSES,
    "diagnosis",
    f"(SELECT *, {normal_code('catalog_key')} AS official_code FROM {CIE_CATALOG})",
    "nombre",
    "left(claim_code, 1) = left(official_code, 1)",
)

OFFICIAL_MATCHES = f"""
    SELECT cie10, diagnosis, entry_no, catalog_key, coalesce(similarity, 0) AS similarity,
        c.claim_code = official_code AS code_agrees
    FROM {_CODED_CLAIM_DIAGNOSES} c LEFT JOIN (
        FROM {_OFFICIAL_SCORES}
        QUALIFY similarity > 0 AND 1 = row_number() OVER (
            PARTITION BY cie10, diagnosis ORDER BY similarity DESC, entry_no)
    ) USING (cie10, diagnosis)"""

ONE_TO_ONE_MATCHES = f"""
    WITH RECURSIVE scores AS MATERIALIZED {_SCORES},
    candidates AS MATERIALIZED (FROM scores WHERE similarity >= 60),
    picks (diagnoses, pathologies, similarity) AS (
        SELECT []::VARCHAR[], []::BIGINT[], NULL::INT
        UNION ALL (
            SELECT diagnoses || [cie_diagnosis], pathologies || [pathology_id], c.similarity
            FROM picks JOIN candidates c
                ON cie_diagnosis NOT IN diagnoses AND pathology_id NOT IN pathologies
            ORDER BY c.similarity DESC, pathology_id, cie_diagnosis LIMIT 1))
    SELECT diagnoses[-1] AS cie_diagnosis, pathologies[-1] AS pathology_id, similarity
    FROM picks WHERE similarity IS NOT NULL"""

_SPELLING_LINKS = similar_pairs_sql(
    f"(SELECT cie_diagnosis AS text, claim_rows AS tag FROM {SPELLING_COUNTS})",
    min_score=95,
)

SPELLING_CLUSTERS = f"""
    WITH RECURSIVE links AS MATERIALIZED {_SPELLING_LINKS},
    reach (diagnosis, row_count, other, other_rows) AS (
        SELECT text_a, tag_a, text_b, tag_b FROM links
        UNION
        SELECT diagnosis, row_count, text_b, tag_b FROM reach JOIN links ON text_a = other)
    SELECT diagnosis, first(other ORDER BY other_rows DESC, other) AS canonical,
        count(*) AS cluster_size, row_count
    FROM reach GROUP BY diagnosis, row_count"""
