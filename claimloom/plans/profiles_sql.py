"""DuckDB SQL for the data quality profiles, with one subquery per metric."""

from claimloom.sources import exports
from claimloom.sources.closures import FIELD_PATHS, FLAG_FIELDS
from claimloom.sources.exports_sql import (
    DIAGNOSIS_BRIDGE,
    CERTIFICATES,
    CLAIMS,
    DATED_FLAT_CONSULTATIONS,
    PATHOLOGIES,
    TERMS,
    union,
)


def _build_metric_sql(
    check_name, column=None, item=None, number="NULL", text="NULL", source="FROM t"
) -> str:
    labels = ", ".join(
        f"'{name}'" if name else "NULL::VARCHAR" for name in (check_name, column, item)
    )
    return f"SELECT {labels}, ({number})::DOUBLE, ({text})::VARCHAR {source}"


def _key(column: str) -> str:
    return _build_metric_sql(
        "key_unique", column, number=f"count(DISTINCT {column}) = count(*)"
    )


def _build_distinct_sql(column: str) -> str:
    return _build_metric_sql("distinct", column, number=f"count(DISTINCT {column})")


def _build_frequency_sql(column: str, top: int | str = "ALL") -> str:
    return f"""SELECT 'frequency', '{column}', {column}, count(*), NULL FROM t
        WHERE {column} IS NOT NULL GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT {top}"""


def _build_range_sql(column: str) -> str:
    return union(
        _build_metric_sql("range", column, agg, text=f"{agg}({column})")
        for agg in ("min", "max")
    )


def _build_summary_sql(column: str) -> str:
    value = f"{column}::DOUBLE"
    stats = {"mean": f"avg({value})", "std": f"stddev_samp({value})"}
    stats |= {name: f"{name}({value})" for name in ("count", "min", "max")}
    stats |= {f"p{pct}": f"quantile_cont({value}, {pct / 100})" for pct in (25, 50, 75)}
    return union(
        _build_metric_sql("summary", column, stat, expr) for stat, expr in stats.items()
    )


def _before(column: str, bound_column: str) -> str:
    return _build_metric_sql(
        "before", column, bound_column, f"count(*) FILTER ({column} < {bound_column})"
    )


def _build_orphans_sql(column: str, parent_table: str, parent_key: str) -> str:
    source = f"FROM t ANTI JOIN {parent_table} p ON t.{column} IS NOT DISTINCT FROM p.{parent_key}"
    return _build_metric_sql("orphans", column, number="count(*)", source=source)


def _build_relationship_sql(column: str, parent_table: str, parent_key: str) -> str:
    source = f"FROM {parent_table} p ANTI JOIN t ON t.{column} IS NOT DISTINCT FROM p.{parent_key}"
    childless_sql = _build_metric_sql(
        "childless", column, number="count(*)", source=source
    )
    return union([_build_orphans_sql(column, parent_table, parent_key), childless_sql])


def _build_profile_sql(
    table_name: str, relation: str, columns, *check_queries: str
) -> str:
    metric_queries = [
        _build_metric_sql("rows", number="count(*)"),
        _build_metric_sql("columns", number=len(columns), source=""),
        *(
            _build_metric_sql("nulls", name, number=f"count(*) - count({name})")
            for name in columns
        ),
        *check_queries,
    ]
    return f"""WITH t AS MATERIALIZED {relation}
        SELECT '{table_name}' AS table_name, *
        FROM ({union(metric_queries)}) AS figures (check_name, column_name, item, value_num, value_text)"""


CERTIFICATE_PROFILE = _build_profile_sql(
    "certificates",
    CERTIFICATES,
    exports.CERTIFICATES.types,
    _key("id"),
    *map(_build_distinct_sql, ("numero_certificado", "ciudad")),
    _build_frequency_sql("sexo"),
    _build_frequency_sql("ciudad", 10),
    _build_summary_sql("edad"),
    _build_range_sql("fecha_nacimiento"),
)

TERM_PROFILE = _build_profile_sql(
    "terms",
    TERMS,
    exports.TERMS.types,
    _key("id"),
    *map(_build_range_sql, ("fecha_inicio_vigencia", "fecha_fin_periodo")),
    _before("fecha_fin_periodo", "fecha_inicio_vigencia"),
    _build_relationship_sql("certificate_number", "certificates", "id"),
)

CONSULTATION_PROFILE = _build_profile_sql(
    "consultations",
    DATED_FLAT_CONSULTATIONS,
    [
        "id",
        "certificate_number",
        "fecha_consulta",
        "specialty",
        "received_at",
        *FIELD_PATHS,
    ],
    _key("id"),
    _build_range_sql("fecha_consulta"),
    _build_frequency_sql("specialty", 30),
    *map(_build_frequency_sql, FLAG_FIELDS),
    _build_relationship_sql("certificate_number", "certificates", "id"),
)

DIAGNOSIS_PROFILE = _build_profile_sql(
    "diagnoses",
    DIAGNOSIS_BRIDGE,
    ["consultation_id", "diagnosis"],
    _build_distinct_sql("consultation_id"),
    _build_relationship_sql("consultation_id", "consultations", "id"),
    _build_orphans_sql("diagnosis", "pathologies", "id"),
)

PATHOLOGY_PROFILE = _build_profile_sql(
    "pathologies",
    PATHOLOGIES,
    exports.PATHOLOGIES.types,
    _key("id"),
    *map(_build_distinct_sql, ("code", "name")),
    _build_frequency_sql("name", 10),
)

CLAIM_PROFILE = _build_profile_sql(
    "claims",
    CLAIMS,
    exports.CLAIMS.types,
    _key("siniestro"),
    *map(_build_distinct_sql, ("state", "cie10", "diagnosis")),
    _build_frequency_sql("tipo_pago"),
    *(_build_frequency_sql(name, 10) for name in ("state", "causa", "clasf_prov")),
    *map(_build_range_sql, exports.CLAIM_DATE_COLUMNS),
    *map(_build_summary_sql, exports.CLAIM_AMOUNT_COLUMNS),
    _before("fecha_primergasto", "fecha_ocurrido"),
    _before("fecha_pago", "fecha_ocurrido"),
    _before("fecha_pago", "fecha_primergasto"),
    _build_relationship_sql("numcertificado", "certificates", "numero_certificado"),
    """SELECT 'month_pair', 'cve_mes', cve_mes || ' ' || mes_cont, NULL, NULL FROM t
        WHERE cve_mes IS NOT NULL AND mes_cont IS NOT NULL
        GROUP BY cve_mes, mes_cont ORDER BY cve_mes, mes_cont LIMIT 30""",
)

PROFILE_REPORT = union(
    [
        CERTIFICATE_PROFILE,
        TERM_PROFILE,
        CONSULTATION_PROFILE,
        DIAGNOSIS_PROFILE,
        PATHOLOGY_PROFILE,
        CLAIM_PROFILE,
    ]
)
