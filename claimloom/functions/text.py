"""Text normalization as native column expressions. Case conversion affects ASCII letters only."""

from __future__ import annotations

import unicodedata
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    nullif,
    regexp_replace,
    substring,
    translate,
    trim,
)

# The angstrom sign is the last code point that decomposes into an ASCII letter.
LAST_DECOMPOSABLE_LETTER = 0x212B


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace and literals such as ``NA`` are preserved."""
    return nullif(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def normal_code(code: Column) -> Column:
    """Uppercase a diagnosis code and remove dots and spaces, returning null if it ends up empty."""
    return empty_to_null(translate(code, ascii_lowercase + ". ", ascii_uppercase))


def code_category(code: Column) -> Column:
    """Return the category (first three characters) of a normalized diagnosis code."""
    return substring(code, 1, 3)


def shape(text: Column) -> Column:
    """Return a value's format mask: ``9`` for digits, ``A`` and ``a`` for letters."""
    return translate(
        text, digits + ascii_uppercase + ascii_lowercase, "9" * 10 + "A" * 26 + "a" * 26
    )


def fold(text: Column) -> Column:
    """Build a match key that ignores case, accents and punctuation, or null if it would be empty.

    Diacritics are stripped from both composed and decomposed letters, and each run of characters
    other than A-Z and 0-9 collapses to a single space.
    """
    unaccented = translate(
        regexp_replace(text, r"\p{Mn}+", ""), *_build_accent_translation()
    )
    return empty_to_null(trim(regexp_replace(unaccented, "[^A-Z0-9]+", " ")))


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map letters to their uppercase ASCII base letter."""
    base_chars = {
        chr(code_point): unicodedata.normalize("NFD", chr(code_point))[0]
        for code_point in range(ord("a"), LAST_DECOMPOSABLE_LETTER + 1)
    }
    mapping = {
        char: base
        for char, base in base_chars.items()
        if base.isascii() and base.isalpha()
    }
    return "".join(mapping), "".join(mapping.values()).upper()
