"""Accessors for parsed JSON in ``variant`` columns. Getters return null for a missing path."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    is_variant_null,
    schema_of_variant,
    try_variant_get,
    when,
)


def get_variant(document: Column, path: str) -> Column:
    """Return the value at `path`. JSON null is preserved; only a missing key returns SQL null."""
    return try_variant_get(document, path, "variant")


def get_text(document: Column, path: str = "$") -> Column:
    """Return strings unescaped, other values as JSON text, and SQL null for a JSON null."""
    return try_variant_get(document, path, "string")


def get_array_elements(document: Column, path: str = "$") -> Column:
    """Return the elements of the array at `path`, or null if the value is not an array."""
    return try_variant_get(document, path, "array<variant>")


def get_object_entries(document: Column, path: str = "$") -> Column:
    """Return the object at `path` as a map, or null if the value is not an object."""
    return try_variant_get(document, path, "map<string,variant>")


def is_object(document: Column, path: str = "$") -> Column:
    """Check whether `path` holds an object. Only objects cast to a struct, even an empty one."""
    return try_variant_get(document, path, "struct<>").isNotNull()


def array_length(document: Column, path: str = "$") -> Column:
    """Return the length of the array at `path` without copying it, or null for a non-array."""
    return array_size(try_variant_get(document, path, "array<struct<>>"))


def is_empty_array(document: Column, path: str = "$") -> Column:
    return array_length(document, path).eqNullSafe(0)


def is_missing_or_null(document: Column, path: str = "$") -> Column:
    """Check whether `path` is missing or holds a JSON null."""
    return get_text(document, path).isNull()


def is_integer(value: Column) -> Column:
    """Check whether `value` is a 64-bit integer written without a fraction or exponent."""
    return schema_of_variant(value) == "BIGINT"


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def json_type(value: Column) -> Column:
    """Return the JSON type name: object, array, null, string, boolean or number."""
    return (
        when(is_object(value), "object")
        .when(array_length(value).isNotNull(), "array")
        .when(is_variant_null(value), "null")
        .when(is_string(value), "string")
        .when(schema_of_variant(value) == "BOOLEAN", "boolean")
        .otherwise("number")
    )
