"""Load delivered files with a schema inferred from their headers, so new columns need no code change."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from claimloom.operators.cleaning import raise_on_errors
from claimloom.operators.literals import literal_table
from claimloom.operators.profiling import compute_column_statistics
from claimloom.plans.intake import CLAIM_FEED, CONSULTATION_FEED, quarantine_lines
from claimloom.session import run_concurrently
from claimloom.sources import closures, deliveries
from claimloom.sources.deliveries import FeedSpec
from claimloom.sources.exports import DELIVERY_LINES
from claimloom.sources.lake import Lake
from claimloom.sources.scratch import ScratchSpace

SCHEMA, FLAT = "delivered", "flat_consultations"
# Source file and line number of each stored row.
LINEAGE_COLUMNS = ("_file_name", "_line_no")
PREVIEW_ROWS = 3


class _ParsedTable(NamedTuple):
    """Parsed rows with `LINEAGE_COLUMNS`, and a mapping from each data column to its source header."""

    rows: DataFrame
    headers: dict[str, str]


def load_open_schema(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish both feeds and the flattened consultations with all columns, and profile each column.

    Values are kept as strings. Rejected lines are quarantined, and each table's row count, column
    count and preview rows are written to the lake's reports. With `strict`, an invalid closure
    raises before anything is overwritten.
    """
    lake = Lake(spark, lake_root)
    lines = DELIVERY_LINES.scan(spark, data_dir)
    feeds = (CLAIM_FEED, CONSULTATION_FEED)
    with ScratchSpace(spark) as scratch:
        parsed_feeds = run_concurrently(
            spark, *(partial(_parse_feed, lines, feed, scratch) for feed in feeds)
        )
        tables = {feed.name: table for feed, (_, table) in zip(feeds, parsed_feeds)}
        tables[FLAT] = _flatten_consultations(tables[CONSULTATION_FEED.name], strict)
        for feed, (parsed_lines, _) in zip(feeds, parsed_feeds):
            quarantine_lines(parsed_lines, feed, lake)
        published_dfs = run_concurrently(
            spark, *(partial(_publish_table, lake, *entry) for entry in tables.items())
        )

    header_rows = [
        (name, *pair)
        for name, table in tables.items()
        for pair in table.headers.items()
    ]
    header_lookup = literal_table(
        spark, header_rows, "table_name string, column_name string, header string"
    )
    return (
        compute_column_statistics(
            {name: df.drop(*LINEAGE_COLUMNS) for name, df in zip(tables, published_dfs)}
        )
        .join(header_lookup, ["table_name", "column_name"])
        .withColumn("column_name", col("header"))
        .drop("header")
    )


def _parse_feed(
    lines: DataFrame, feed: FeedSpec, scratch: ScratchSpace
) -> tuple[DataFrame, _ParsedTable]:
    """Return all lines of a feed with their parse status, and a table of the accepted rows."""
    feed_lines = scratch.keep(
        lines.filter(col("feed") == feed.name).drop("feed").distinct()
    ).frame
    headers = deliveries.get_header_names(feed_lines, feed.delimiter)
    aliases = [f"cell_{index}" for index in range(len(headers))]
    inferred_feed = replace(feed, types=dict.fromkeys(headers, "string"))
    parsed_lines = scratch.keep(
        deliveries.parse_lines(feed_lines, inferred_feed, aliases=aliases)
    ).frame

    # Spark column names are case-insensitive, so append underscores to the later of any colliding names.
    used_names = {*LINEAGE_COLUMNS, closures.FORM, closures.EXACT_FORM}
    columns = []
    for name in headers:
        while name.casefold() in used_names:
            name += "_"
        used_names.add(name.casefold())
        columns.append(name)
    accepted_lines = parsed_lines.filter(col("status") == deliveries.ACCEPTED)
    df = accepted_lines.select("file_name", "line_no", *aliases).toDF(
        *LINEAGE_COLUMNS, *columns
    )
    return parsed_lines, _ParsedTable(df, dict(zip(columns, headers)))


def _flatten_consultations(consultations: _ParsedTable, strict: bool) -> _ParsedTable:
    df, headers = consultations
    if "closure" not in headers:
        df = df.withColumn("closure", lit(None).cast("string"))
    parsed_df = closures.with_form(df)
    if strict:
        reasons = parsed_df.select(
            *LINEAGE_COLUMNS, closures.invalid_reason().alias("reason")
        )
        raise_on_errors(reasons.dropna(subset="reason"), CONSULTATION_FEED.name)
    flat_df = closures.flatten(parsed_df)
    return _ParsedTable(
        flat_df,
        {
            name: headers.get(name, name)
            for name in flat_df.drop(*LINEAGE_COLUMNS).columns
        },
    )


def _publish_table(lake: Lake, name: str, table: _ParsedTable) -> DataFrame:
    published_df = lake.warehouse.publish(f"{SCHEMA}.{name}", table.rows)
    preview = [
        row.asDict()
        for row in published_df.orderBy(*LINEAGE_COLUMNS).limit(PREVIEW_ROWS).collect()
    ]
    lake.report(
        f"{SCHEMA}.{name}",
        {"rows": published_df.count(), "columns": len(table.headers)},
        preview,
    )
    return published_df
