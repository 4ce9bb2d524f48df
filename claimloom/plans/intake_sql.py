"""DuckDB SQL equivalent of the delivery audit."""

from claimloom.plans.intake import CLAIM_FEED, CONSULTATION_FEED
from claimloom.sources.deliveries import FeedSpec
from claimloom.sources.exports_sql import union


def build_parsed_lines_sql(feed: FeedSpec) -> str:
    """Build a subquery that deduplicates and parses a feed's lines.

    Each row includes the parsed ``fields``, the file's ``header`` and an ``accepted`` flag.
    """
    field_pattern = f'("(?:[^"]|"")*"|[^"{feed.delimiter}]*){feed.delimiter}'
    return rf"""(
        WITH lines AS (
            SELECT feed, file_name, line_no, count(*) AS copies, regexp_replace(
                regexp_replace(min(line_text), if(line_no = 1, '^\x{{feff}}', '^'), ''), '\r$', ''
            ) || '{feed.delimiter}' AS closed
            FROM delivery_lines WHERE feed = '{feed.name}' GROUP BY feed, file_name, line_no),
        split AS (
            SELECT *, closed = '{feed.delimiter}' AS blank,
                CASE WHEN regexp_full_match(closed, '(?:{field_pattern})+') THEN [
                    if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                    FOR f IN regexp_extract_all(closed, '{field_pattern}', 1)] END AS fields
            FROM lines)
        SELECT *, (line_no > 1 AND NOT blank AND len(fields) = len(header)) IS TRUE AS accepted
        FROM split LEFT JOIN (
            SELECT file_name, [lower(f) FOR f IN fields] AS header FROM split WHERE line_no = 1
        ) USING (file_name))"""


DELIVERY_AUDIT = union(
    f"""SELECT feed, file_name, header IS NOT NULL AS has_header,
            CASE WHEN has_header
                THEN len([name FOR name IN {list(feed.types)} IF name NOT IN header])::INT
            END AS missing_columns,
            sum(copies - 1)::BIGINT AS repeated_lines, count(*) FILTER (line_no > 1) AS data_lines,
            count(*) FILTER (accepted) AS accepted_lines,
            count(*) FILTER (line_no > 1 AND blank) AS blank_lines,
            data_lines - accepted_lines - blank_lines AS rejected_lines
        FROM {build_parsed_lines_sql(feed)} GROUP BY feed, file_name, header"""
    for feed in (CLAIM_FEED, CONSULTATION_FEED)
)
