"""Profile any number of tables into one long-format report, driven by per-table configuration.

Each table is scanned at most three times, reading only the required columns. Global metrics come
from one aggregation. Distinct counts, key checks and both directions of every foreign key check come
from a single group-by over each key and all columns that reference it, so no join is needed and hot
keys are partially aggregated before the shuffle. Frequencies, quartiles and listings share one table
of value counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    from_json,
    isnotnull,
    isnull,
    lit,
    nanvl,
    posexplode,
    row_number,
    stddev_samp,
    struct,
    to_json,
    when,
)

from claimloom.operators.columns import (
    split_column_labels,
    melt_tables,
    explode_rows,
    union_all,
)
from claimloom.operators.literals import literal_table
from claimloom.operators.quantiles import QUARTILES, compute_exact_quartiles
from claimloom.session import named, store

REPORT_COLUMN_TYPES = {
    "table_name": "string",
    "check_name": "string",
    "column_name": "string",
    "item": "string",
    "value_num": "double",
    "value_text": "string",
}

COUNT_KEY_COLUMNS = ("use", "column_name", "value", "number")
INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")

Tables = Mapping[str, DataFrame]
# A (table name, column name) pair.
ColumnRef = tuple[str, str]


@dataclass(frozen=True)
class Link:
    """A foreign key from `column` to `parent_column` of the table `parent`.

    Reported as ``orphans`` (rows without a parent) and, unless disabled, as ``childless``
    (unreferenced parent rows). Keys are compared with null-safe equality.
    """

    column: str
    parent: str
    parent_column: str
    childless: bool = True


@dataclass(frozen=True)
class DistinctListing:
    """The `limit` lowest distinct, null-free combinations of `columns`, reported as `name`."""

    name: str
    columns: Sequence[str]
    limit: int


@dataclass(frozen=True)
class TableProfile:
    """The checks for one table, in addition to the default ``rows``, ``columns`` and ``nulls``.

    `key` is checked to be unique and non-null. `frequencies` maps a column to the number of most
    frequent values to list, or to None for all. `orderings` holds ``(checked, bound)`` pairs of date
    columns and counts the rows where ``checked`` is earlier than ``bound``.
    """

    table: str
    key: str | None = None
    distinct: Sequence[str] = ()
    frequencies: Mapping[str, int | None] = field(default_factory=dict)
    ranges: Sequence[str] = ()
    summaries: Sequence[str] = ()
    orderings: Sequence[tuple[str, str]] = ()
    links: Sequence[Link] = ()
    listings: Sequence[DistinctListing] = ()

    @property
    def columns(self) -> set[str]:
        """The columns used by any check other than the null count."""
        column_groups = [
            [self.key] if self.key else [],
            [*self.distinct, *self.frequencies, *self.ranges, *self.summaries],
            [link.column for link in self.links],
            *self.orderings,
            *(listing.columns for listing in self.listings),
        ]
        return set().union(*column_groups)


def profile(tables: Tables, profiles: Sequence[TableProfile]) -> DataFrame:
    """Return one row per metric, with its table, check, column and numeric or text value.

    `tables` must contain the profiled tables and the parent tables of their foreign keys. NaN is
    treated as null. An empty table yields zero counts and null statistics.
    """
    tables = {name: _nan_to_null(df) for name, df in tables.items()}
    reports = [
        *(_compute_global_metrics(tables[spec.table], spec) for spec in profiles),
        *_compute_key_metrics(tables, profiles),
        *_compute_distributions(tables, profiles),
    ]
    return union_all(reports).select(
        *(col(name).cast(dtype) for name, dtype in REPORT_COLUMN_TYPES.items())
    )


def compute_value_counts(melted_df: DataFrame, top_n: int | None = None) -> DataFrame:
    """Compute ``row_count`` for each non-null value of each column in `melted_df`.

    If `top_n` is set, keep only that many values per column, ranked in ``place``, with ties broken
    by the lower value. Each task keeps only its local top N before the ranking shuffle.
    """
    counts = (
        melted_df.dropna(subset="value")
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    return counts if top_n is None else _get_top_values(counts, top_n)


def compute_column_statistics(tables: Tables) -> DataFrame:
    """Compute exact ``row_count``, ``null_count`` and ``distinct_count`` for every table column."""
    columns = [(table, column) for table, df in tables.items() for column in df.columns]
    stats = (
        melt_tables(tables, columns, "string")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count"))).alias("null_count"),
            count("value").alias("distinct_count"),
        )
    )
    return split_column_labels(stats, columns).fillna(0)


def _nan_to_null(df: DataFrame) -> DataFrame:
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return df.withColumns({name: nanvl(named(name), lit(None)) for name in float_cols})


def _compute_global_metrics(df: DataFrame, spec: TableProfile) -> DataFrame:
    """Compute all metrics that need only a single ungrouped aggregation."""
    row_count = count("*")
    metrics = [
        ("rows", None, None, row_count, None),
        ("columns", None, None, len(df.columns), None),
    ]
    metrics += [
        ("nulls", name, None, row_count - count(named(name)), None)
        for name in df.columns
    ]
    for name in spec.ranges:
        metrics.append(("range", name, "min", None, F.min(name).cast("string")))
        metrics.append(("range", name, "max", None, F.max(name).cast("string")))
    agg_funcs = {
        "count": count,
        "mean": avg,
        "std": stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    for name in spec.summaries:
        numeric_col = df[name].cast("double")
        metrics += [
            ("summary", name, item, agg_func(numeric_col), None)
            for item, agg_func in agg_funcs.items()
        ]
    for checked, bound in spec.orderings:
        metrics.append(
            ("before", checked, bound, count_if(df[checked] < df[bound]), None)
        )
    return df.select(
        explode_rows(REPORT_COLUMN_TYPES, [(spec.table, *metric) for metric in metrics])
    )


def _compute_key_metrics(
    tables: Tables, profiles: Sequence[TableProfile]
) -> list[DataFrame]:
    """Compute the ``key_unique``, ``distinct``, ``orphans`` and ``childless`` metrics."""
    # A domain lists a parent column followed by the foreign key columns that reference it.
    domains: dict[ColumnRef, list[ColumnRef]] = {}
    requested = []
    for spec in profiles:
        for link in spec.links:
            parent, child = (link.parent, link.parent_column), (spec.table, link.column)
            domains.setdefault(parent, [parent]).append(child)
            checks = ("orphans", "childless") if link.childless else ("orphans",)
            requested += [(parent, child, check) for check in checks]
    for spec in profiles:
        key_checks = [(spec.key, "key_unique")] if spec.key else []
        for name, check in [
            *key_checks,
            *((name, "distinct") for name in spec.distinct),
        ]:
            column_ref = spec.table, name
            domain_key = next(
                (key for key, members in domains.items() if column_ref in members),
                column_ref,
            )
            domains.setdefault(domain_key, [column_ref])
            requested.append((domain_key, column_ref, check))
    if not requested:
        return []

    checks_df = literal_table(
        tables[profiles[0].table].sparkSession,
        [
            (list(domains).index(key), domains[key].index(ref), *ref, check)
            for key, ref, check in requested
        ],
        "domain int, member int, table_name string, column_name string, check_name string",
    )
    empty_default = (col("check_name") == "key_unique").cast("long")
    metric_value = coalesce(col("figures")[col("check_name")], empty_default)
    report = checks_df.join(
        _compute_domain_counts(tables, list(domains.values())),
        ["domain", "member"],
        "left",
    )
    return [
        report.select(
            "table_name", "check_name", "column_name", metric_value.alias("value_num")
        )
    ]


def _compute_domain_counts(tables: Tables, domains: list[list[ColumnRef]]) -> DataFrame:
    """Compute the four key metrics for each member of each domain, as the map column ``figures``.

    Domains with only integer columns are grouped as bigint, and all others as string.
    """
    rows_by_table = defaultdict(list)
    for domain, members in enumerate(domains):
        all_integers = all(
            dict(tables[table].dtypes)[name] in INTEGER_TYPES for table, name in members
        )
        for member, (table, name) in enumerate(members):
            number, text = (
                (named(name), lit(None)) if all_integers else (lit(None), named(name))
            )
            rows_by_table[table].append(
                (domain, member, number.cast("bigint"), text.cast("string"))
            )
    columns = ("domain", "member", "number", "text")
    melted_df = union_all(
        tables[table].select(explode_rows(columns, rows))
        for table, rows in rows_by_table.items()
    )

    count_exprs = [
        count_if(col("member") == member) for member in range(max(map(len, domains)))
    ]
    value_counts = melted_df.groupBy("domain", "number", "text").agg(
        array(*count_exprs).alias("counts")
    )
    member_count = col("own")
    parent_count = col("counts")[0]
    distinct_count = count_if(
        (member_count > 0) & (isnotnull("number") | isnotnull("text"))
    )
    metrics = create_map(
        *(lit("distinct"), distinct_count),
        *(lit("key_unique"), (distinct_count == F.sum(member_count)).cast("long")),
        *(lit("orphans"), F.sum(when(parent_count == 0, member_count))),
        *(lit("childless"), F.sum(when(member_count == 0, parent_count))),
    )
    per_member = value_counts.select("*", posexplode("counts").alias("member", "own"))
    return per_member.groupBy("domain", "member").agg(metrics.alias("figures"))


def _compute_distributions(
    tables: Tables, profiles: Sequence[TableProfile]
) -> list[DataFrame]:
    """Compute frequencies, quartiles and listings from one materialized table of value counts."""
    melted_dfs = []
    for spec in profiles:
        rows = [("frequency", name, col(name), None) for name in spec.frequencies]
        rows += [("summary", name, None, col(name)) for name in spec.summaries]
        for listing in spec.listings:
            rows.append(
                ("listing", listing.name, to_json(struct(*listing.columns)), None)
            )
        typed_rows = [
            (
                check_type,
                f"{spec.table}.{name}",
                lit(text).cast("string"),
                lit(number).cast("double"),
            )
            for check_type, name, text, number in rows
        ]
        melted_dfs += (
            [tables[spec.table].select(explode_rows(COUNT_KEY_COLUMNS, typed_rows))]
            if typed_rows
            else []
        )
    if not melted_dfs:
        return []

    counts = store(
        union_all(melted_dfs)
        .groupBy(*COUNT_KEY_COLUMNS)
        .agg(count("*").alias("row_count"))
    ).frame
    frequencies, summaries, listings = (
        counts.filter(col("use") == check_type)
        for check_type in ("frequency", "summary", "listing")
    )
    return [
        *_compute_frequencies(frequencies.dropna(subset="value"), profiles),
        *_compute_quartiles(summaries, profiles),
        *(
            _build_listing(listings, tables, spec.table, listing)
            for spec in profiles
            for listing in spec.listings
        ),
    ]


def _compute_frequencies(
    counts: DataFrame, profiles: Sequence[TableProfile]
) -> list[DataFrame]:
    requested = [
        (spec.table, *entry) for spec in profiles for entry in spec.frequencies.items()
    ]
    reports = []
    for is_limited in (True, False):
        subset = [
            (table, name, top_n)
            for table, name, top_n in requested
            if bool(top_n) == is_limited
        ]
        if not subset:
            continue
        ranked = (
            _get_top_values(counts, max(top_n for _, _, top_n in subset))
            if is_limited
            else counts
        )
        labelled = split_column_labels(ranked, subset, "top int", how="inner")
        reports.append(
            (
                labelled.filter(col("place") <= col("top")) if is_limited else labelled
            ).select(
                "table_name",
                lit("frequency").alias("check_name"),
                "column_name",
                col("value").alias("item"),
                col("row_count").alias("value_num"),
            )
        )
    return reports


def _get_top_values(counts: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("column_name").orderBy(desc("row_count"), "value")
    return counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )


def _compute_quartiles(
    counts: DataFrame, profiles: Sequence[TableProfile]
) -> list[DataFrame]:
    requested = [
        (spec.table, name, "summary") for spec in profiles for name in spec.summaries
    ]
    if not requested:
        return []
    quartiles = compute_exact_quartiles(
        counts, ["column_name"], "number", weight="row_count"
    )
    report = split_column_labels(quartiles, requested, "check_name string")
    metrics = explode_rows(
        ("item", "value_num"), [(name, col(name)) for name in QUARTILES]
    )
    return [report.select("table_name", "check_name", "column_name", metrics)]


def _build_listing(
    counts: DataFrame, tables: Tables, table: str, listing: DistinctListing
) -> DataFrame:
    columns = listing.columns
    combination = from_json("value", tables[table].select(*columns).schema).alias(
        "combination"
    )
    combinations_df = counts.filter(
        col("column_name") == f"{table}.{listing.name}"
    ).select(combination)
    lowest_df = (
        combinations_df.select("combination.*")
        .dropna()
        .orderBy(*columns)
        .limit(listing.limit)
    )
    return lowest_df.select(
        lit(table).alias("table_name"),
        lit(listing.name).alias("check_name"),
        lit(columns[0]).alias("column_name"),
        concat_ws(" ", *columns).alias("item"),
    )
