"""DuckDB SQL reference queries for the code list reports."""

from claimloom.functions.text_sql import normal_code
from claimloom.sources.exports_sql import CIE_CATALOG, PATHOLOGIES, RAW_CLAIMS, union

_CODE_LISTS = {
    "pathologies": f"(SELECT code, name FROM {PATHOLOGIES})",
    "cie_catalog": f"(SELECT catalog_key AS code, nombre AS name FROM {CIE_CATALOG})",
    "claims": f"(SELECT cie10 AS code, diagnosis AS name FROM {RAW_CLAIMS})",
}

CATALOG_CARDINALITY = union(
    f"""SELECT '{source}' AS source, count(*) AS row_count, count(DISTINCT (code, name)) AS pairs,
            count(DISTINCT code) AS codes, count(DISTINCT name) AS names,
            pairs = codes AND pairs = names AS one_to_one
        FROM {relation}"""
    for source, relation in _CODE_LISTS.items()
)

CATALOG_CONFLICTS = union(
    f"""SELECT '{source}' AS source, '{side}' AS side, {side} AS item,
            count(DISTINCT {other}) AS partners, min({other}) AS first_partner,
            max({other}) AS last_partner
        FROM {relation} WHERE {side} IS NOT NULL GROUP BY {side} HAVING partners > 1"""
    for source, relation in _CODE_LISTS.items()
    for side, other in [("code", "name"), ("name", "code")]
)

CLAIM_CODE_VALIDATION = f"""
    WITH official AS (
        SELECT {normal_code("catalog_key")} AS code, nombre FROM {CIE_CATALOG}
        QUALIFY row_number() OVER (PARTITION BY code ORDER BY entry_no) = 1),
    codes AS (
        SELECT cie10, {normal_code("cie10")} AS normal_code, count(*) AS row_count
        FROM {RAW_CLAIMS} GROUP BY cie10)
    SELECT cie10, normal_code,
        CASE WHEN normal_code IS NULL THEN 'missing' WHEN whole.code IS NOT NULL THEN 'listed'
            WHEN category.code IS NOT NULL THEN 'category_only' ELSE 'unknown' END AS status,
        if(whole.code IS NOT NULL, whole.nombre, category.nombre) AS official_name, row_count
    FROM codes
    LEFT JOIN official whole ON whole.code = normal_code
    LEFT JOIN official category ON category.code = left(normal_code, 3)"""

GARBLED_NAME_REPAIRS = r"""
    SELECT diagnosis, count(nombre) AS candidates,
        if(count(nombre) = 1, min(nombre), NULL) AS repaired, row_count
    FROM (SELECT diagnosis, count(*) AS row_count FROM claims WHERE '¿' IN diagnosis GROUP BY ALL)
    LEFT JOIN (SELECT DISTINCT nombre FROM cie_catalog WHERE '¿' NOT IN nombre)
        ON regexp_full_match(nombre, '(?s)' || replace(regexp_escape(diagnosis), '¿', '.'))
    GROUP BY diagnosis, row_count"""
