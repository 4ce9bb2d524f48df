"""DuckDB SQL equivalents of the entity resolution jobs, using all-pairs comparison."""

from claimloom.functions.text_sql import normalise_text_sql, similar_pairs_sql
from claimloom.sources.exports_sql import CERTIFICATES, union

NAME_KEYS = (
    f"SELECT id, nombre, {normalise_text_sql('nombre')} AS name_key FROM {CERTIFICATES}"
)

_NAMES = f"(SELECT DISTINCT {normalise_text_sql('nombre')} AS text, 0 AS tag FROM certificates)"

SIMILAR_NAMES = f"""
    SELECT text_a AS name_a, text_b AS name_b, similarity
    FROM {similar_pairs_sql(_NAMES, 95, "text_a < text_b")}"""

_PEOPLE = f"""(
    SELECT {normalise_text_sql("nombre")} AS text, struct_pack(id, fecha_nacimiento, ciudad) AS tag
    FROM {CERTIFICATES})"""

_SAME_BLOCK_CONDITION = """tag_a.fecha_nacimiento = tag_b.fecha_nacimiento AND tag_a.ciudad = tag_b.ciudad
    AND tag_a.id < tag_b.id"""

DUPLICATE_MEMBER_PAIRS = f"""
    SELECT tag_a.id AS id_a, tag_b.id AS id_b, max(similarity) AS similarity
    FROM {similar_pairs_sql(_PEOPLE, 90, _SAME_BLOCK_CONDITION)} GROUP BY ALL"""

_LINKS = union(
    f"SELECT a.id AS source, b.id AS target FROM traits a JOIN traits b USING ({join_key})"
    for join_key in ("numero_certificado", "mailbox", "fecha_nacimiento, name")
)

_NORMALIZED_EMAIL = """CASE WHEN '@' IN email THEN
    translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END"""


def _build_clusters_sql(attributes_sql: str, edges_sql: str) -> str:
    return f"""
        WITH RECURSIVE traits AS MATERIALIZED ({attributes_sql}),
        links AS MATERIALIZED ({edges_sql}),
        reach (id, other) AS (
            SELECT id, id FROM certificates
            UNION
            SELECT id, target FROM reach JOIN links ON source = other)
        SELECT id, min(other) AS person_id, count(*) AS cluster_size FROM reach GROUP BY id"""


IDENTITY_CLUSTERS = _build_clusters_sql(
    f"""SELECT id, numero_certificado, fecha_nacimiento, {normalise_text_sql("nombre")} AS name,
            {_NORMALIZED_EMAIL} AS mailbox
        FROM {CERTIFICATES}""",
    _LINKS,
)

_MATCH_CONDITION = """(tag_a.number = tag_b.number OR tag_a.own_email = tag_b.own_email
    OR tag_a.born = tag_b.born AND (tag_a.city = tag_b.city OR text_a = text_b))"""

_PERSON_CLUSTERS = _build_clusters_sql(
    f"""SELECT {normalise_text_sql("nombre")} AS text, struct_pack(
            id, born, number := numero_certificado, city := {normalise_text_sql("ciudad")},
            own_email := if(count(DISTINCT born) OVER (PARTITION BY mailbox) < 2, mailbox, NULL)
        ) AS tag
        FROM (SELECT *, nullif(fecha_nacimiento, DATE '1900-01-01') AS born, {_NORMALIZED_EMAIL} AS mailbox
              FROM {CERTIFICATES})""",
    f"SELECT tag_a.id AS source, tag_b.id AS target FROM {similar_pairs_sql('traits', 90, _MATCH_CONDITION)}",
)

_PERSON_FIELDS = ("nombre", "email", "fecha_nacimiento", "ciudad", "sexo")

_SURVIVORSHIP_COLUMNS = ", ".join(
    f"""(SELECT {name} FROM records WHERE person_id = r.person_id AND {name} IS NOT NULL
        GROUP BY {name} ORDER BY count(DISTINCT id) DESC, max(id) DESC, {name} DESC LIMIT 1)
        AS {name}""" for name in _PERSON_FIELDS
)

_CONFLICT_COUNT = " + ".join(
    f"(count(DISTINCT r.{name}) > 1)::BIGINT" for name in _PERSON_FIELDS
)

GOLDEN_RECORDS = f"""
    WITH records AS MATERIALIZED (
        SELECT * REPLACE (
            {_NORMALIZED_EMAIL} AS email, nullif(fecha_nacimiento, DATE '1900-01-01') AS fecha_nacimiento)
        FROM {CERTIFICATES} JOIN ({_PERSON_CLUSTERS}) USING (id))
    SELECT person_id, count(DISTINCT id) AS certificates, {_SURVIVORSHIP_COLUMNS}, {_CONFLICT_COUNT} AS disputed_fields
    FROM records r GROUP BY person_id"""
