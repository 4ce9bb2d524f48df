"""URL canonicalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    substr,
    substring,
    transform,
    unhex,
    upper,
    when,
)

# Query parameters used only for campaign and click tracking.
TRACKING_PARAM_PATTERN = "(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encodings of unreserved characters: letters, digits and `-._~`.
UNRESERVED_ESCAPE_PATTERN = "(?i)^(2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"
URL_PARTS_PATTERN = (
    r"^(?:([A-Za-z][A-Za-z0-9+.-]*)://)?(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)


def canonical_url(url: Column) -> Column:
    """Return the canonical URL used as a web archive key, or null if `url` is null or has no host.

    Strips the http(s) scheme, credentials, a leading `www.`, the default port, the fragment and
    tracking parameters. Lowercases the host, normalises percent-encoding and dot segments per
    RFC 3986, and sorts the remaining parameters. The case of the path and query is preserved.
    """
    scheme, host, path, query = (
        regexp_extract(url, URL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    origin = lower(concat(scheme, lit("://"), host))
    origin = regexp_replace(origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    origin = regexp_replace(origin, r"^(https?)?://(www\.)?|\.$", "")

    query_params = F.filter(
        split(_normalise_percent_encoding(query), "&"),
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    path_and_query = concat_ws(
        "?", _remove_dot_segments(_normalise_percent_encoding(path)), query
    )
    return concat(nullif(origin, lit("")), path_and_query)


def _normalise_percent_encoding(text: Column) -> Column:
    def normalise_escape(part: Column, index: Column) -> Column:
        hex_code = substring(part, 1, 2)
        rest = substr(part, lit(3))
        return (
            when(index == 0, part)
            .when(
                part.rlike(UNRESERVED_ESCAPE_PATTERN),
                concat(unhex(hex_code).cast("string"), rest),
            )
            .otherwise(concat(lit("%"), upper(hex_code), rest))
        )

    return array_join(transform(split(text, "%"), normalise_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == ".", acc)
            .when(segment == "..", regexp_replace(acc, "/[^/]*$", ""))
            .otherwise(concat(acc, lit("/"), segment))
        )

    # A path ending in a dot segment refers to a directory, so add a trailing slash.
    terminated_path = regexp_replace(path, r"(/\.\.?)$", "$1/")
    return aggregate(
        split(substr(terminated_path, lit(2)), "/"), lit(""), resolve_segment
    )
