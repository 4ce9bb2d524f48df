"""DuckDB SQL for the row, null and distinct counts of each column in the delivered files."""

from claimloom.operators.documents import ROOT_PATH
from claimloom.plans.intake import CLAIM_FEED, CONSULTATION_FEED
from claimloom.plans.intake_sql import build_parsed_lines_sql
from claimloom.sources.closures import FIELD_PATHS

_FIELD_PATH_VALUES = ", ".join(
    f"('{name}', '{path.replace(ROOT_PATH, '$')}')"
    for name, path in FIELD_PATHS.items()
)

DELIVERED_COLUMNS = f"""
    WITH parsed AS MATERIALIZED (
        FROM {build_parsed_lines_sql(CLAIM_FEED)} UNION ALL FROM {build_parsed_lines_sql(CONSULTATION_FEED)}),
    found AS (FROM (SELECT DISTINCT feed, unnest(header) AS name FROM parsed) WHERE name <> ''),
    paths (name, path) AS (VALUES {_FIELD_PATH_VALUES}),
    wanted (table_name, column_name, feed, source, path) AS (
        SELECT feed, name, feed, name, NULL FROM found
        UNION ALL
        SELECT 'flat_consultations', name, feed, name, NULL FROM found ANTI JOIN paths USING (name)
        WHERE feed = 'consultations' AND name <> 'closure'
        UNION ALL
        SELECT 'flat_consultations', name, 'consultations', 'closure', path FROM paths),
    cells AS (
        SELECT wanted.*, accepted, fields[list_position(header, source)] AS cell, nullif(
            if(path IS NULL, cell, if(json_valid(cell), cell, NULL)::JSON ->> path), '') AS value
        FROM wanted LEFT JOIN (FROM parsed WHERE accepted) USING (feed))
    SELECT table_name, column_name, count(accepted) AS row_count,
        count(accepted) - count(value) AS null_count, count(DISTINCT value) AS distinct_count
    FROM cells GROUP BY ALL"""
