"""Resolve an archive's "not modified" revisits to the full responses that they refer to.

Each revisit is as-of joined to the latest earlier full response for its canonical URL. If their
validators match, it takes that response's payload and headers, updated per the RFC 9111 caching
rules. Matching shuffles only keys and headers; payloads are joined once, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    floor,
    lit,
    lower,
    regexp_replace,
    split,
    struct,
    transform,
    unix_seconds,
    when,
)

from claimloom.llm.frames import aggregate_for_join
from claimloom.llm.warc import parse_records
from claimloom.session import store
from claimloom.sources.scratch import ScratchSpace

# Headers that are hop-by-hop or describe the stored payload. A revisit must not overwrite them.
PROTECTED_HEADERS = [
    "connection",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
]
RESPONSE_HEAD_COLUMNS = ["record_id", "etag", "last_modified", "headers"]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit or 304 response in the raw `record` column.

    Each row has its `record_id`, `target_uri`, `url` and `date`; the `response_id` and
    `response_date` of the latest untruncated 200 response strictly before it; and an `outcome`:

    - `resolved`: the ETags match or, if either is missing, the Last-Modified dates do. Only these
      rows have the merged `headers` and the `payload`.
    - `changed`: the validators differ, so the revalidated version is not in the archive.
    - `unverified`: the two records have no validator type in common.
    - `no_response`: there is no earlier full response, or the revisit has no URL or date.

    Ties on the response timestamp are broken by the greatest record id. Duplicate revisits are
    preserved; duplicate responses are deduplicated. Null and unparseable records are ignored.
    """
    parsed = parse_records(records)
    is_response = col("type") == "response"
    is_full = is_response & (col("status") == 200) & ~col("truncated")
    is_revisit = (is_response & (col("status") == 304)) | (
        (col("type") == "revisit") & col("profile").contains("/server-not-modified")
    )
    has_join_keys = col("url").isNotNull() & col("date").isNotNull()
    version = struct("record_id", "target_uri", "date").alias("version")

    with ScratchSpace(records.sparkSession) as scratch:
        metadata = scratch.keep(parsed.drop("payload")).frame
        revisits = metadata.filter(is_revisit)
        full_responses = metadata.filter(is_full & has_join_keys)
        stored_response = F.max(struct(version, *RESPONSE_HEAD_COLUMNS)).alias("stored")
        responses = aggregate_for_join(full_responses, ["url", "date"], stored_response)

        joinable = revisits.filter(has_join_keys)
        matched = joinable.join(
            find_latest_prior_response(joinable, full_responses), ["url", "date"]
        ).join(
            responses.withColumnRenamed("date", "response_date"),
            ["url", "response_date"],
            "left",
        )
        matched = matched.unionByName(
            revisits.filter(~has_join_keys), allowMissingColumns=True
        )
        classified = store(_classify_revisits(matched)).frame
        has_duplicates = (
            full_responses.groupBy(version).count().filter(col("count") > 1).count()
        )

    payloads = parsed.select(version, "payload", is_full.alias("is_full")).filter(
        "is_full"
    )
    if has_duplicates:
        payloads = aggregate_for_join(
            payloads, ["version"], F.max("payload").alias("payload")
        )
    resolved = classified.filter(col("outcome") == "resolved")
    with_payloads = resolved.join(
        payloads.select("version", "payload").hint("merge"), "version"
    )
    unresolved = classified.filter(col("outcome") != "resolved")
    return unresolved.unionByName(with_payloads, allowMissingColumns=True).drop(
        "version"
    )


def find_latest_prior_response(visits: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the latest earlier `response_date`, or null, per distinct visit `url` and `date`.

    Each URL's history is partitioned by day. One window runs over the distinct timestamps within a
    day, and a second forward-fills the last response across days. This avoids a range join and
    spreads even a heavily skewed URL over many tasks.
    """
    events = visits.select("url", "date", lit(False).alias("is_response")).union(
        responses.select("url", "date", lit(True))
    )
    response_date = when(col("is_response"), col("date"))
    events = events.withColumn("day", floor(unix_seconds("date") / 86_400))

    def latest_prior_date(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return F.max("answered").over(window.rowsBetween(Window.unboundedPreceding, -1))

    days = events.groupBy("url", "day").agg(F.max(response_date).alias("answered"))
    days = days.select(
        "url", "day", latest_prior_date("day", "url").alias("on_earlier_day")
    )
    timestamps = events.groupBy("url", "day", "date").agg(
        F.max(response_date).alias("answered"),
        F.min("is_response").alias("only_responses"),
    )
    timestamps = timestamps.withColumn(
        "on_same_day", latest_prior_date("date", "url", "day")
    )
    visit_timestamps = timestamps.filter(~col("only_responses")).join(
        days, ["url", "day"]
    )
    latest_date = coalesce("on_same_day", "on_earlier_day")
    return visit_timestamps.select("url", "date", latest_date.alias("response_date"))


def _classify_revisits(matched: DataFrame) -> DataFrame:
    stored = col("stored")
    validators_match = coalesce(
        _normalise_etag(col("etag")) == _normalise_etag(stored["etag"]),
        col("last_modified") == stored["last_modified"],
    )
    outcome = (
        when(stored.isNull(), "no_response")
        .when(validators_match, "resolved")
        .when(~validators_match, "changed")
        .otherwise("unverified")
    )
    return matched.select(
        *("record_id", "target_uri", "url", "date"),
        stored["record_id"].alias("response_id"),
        "response_date",
        outcome.alias("outcome"),
        when(validators_match, _merge_headers(stored["headers"], col("headers"))).alias(
            "headers"
        ),
        stored["version"].alias("version"),
    )


def _normalise_etag(etag: Column) -> Column:
    """Strip the `W/` prefix, since servers use weak ETag comparison for "not modified"."""
    return regexp_replace(etag, "^W/", "")


def _merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Return the stored headers that are not overwritten, followed by the allowed new headers."""
    connection = F.filter(
        new_headers, lambda header: lower(header["name"]) == "connection"
    )["value"]
    hop_by_hop = split(lower(array_join(connection, ",")), r"\s*,\s*")
    protected = concat(lit(PROTECTED_HEADERS), hop_by_hop)
    allowed = F.filter(
        new_headers, lambda header: ~array_contains(protected, lower(header["name"]))
    )
    overwritten = array_except(transform(new_headers["name"], lower), protected)
    retained = F.filter(
        stored_headers,
        lambda header: ~array_contains(overwritten, lower(header["name"])),
    )
    return concat(retained, allowed)
