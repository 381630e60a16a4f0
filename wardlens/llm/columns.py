"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Apply :func:`null_to_empty` and replace invalid UTF-8 bytes, which Python would reject, with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in the text."""
    return F.size(words(text)).cast("long")


def hex_digits(number: Column | str) -> Column:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return F.lpad(F.lower(F.hex(number)), 16, "0")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return F.transform(F.array(value), func)[0]


def wrap_row_in_struct(df: DataFrame, **keys: Column) -> DataFrame:
    """Select ``keys`` and nest all input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return df.select(
        *(key.alias(name) for name, key in keys.items()), F.struct("*").alias("row")
    )
