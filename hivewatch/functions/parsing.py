"""Strict parsing of comma-separated text: fields, finite decimals and calendar times.

The feed parser runs on every line, and Catalyst inlines its expressions into the
pushed-down validity filter, so the hot-path helpers avoid arrays and per-row regular
expressions: fields are cut with ``substring_index`` and lengths are byte lengths.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hivewatch.functions.time import as_instant, session_is_utc

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
# The pattern ends in \z, the true end of the text: Java's $ would also match before a
# trailing line terminator and let a carriage return through.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATETIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def split_fields(line: Column | str) -> Column:
    """Split at every comma, keeping empty and trailing fields; no trimming or unquoting."""
    return F.split(_c(line), ",", -1)


def field(fields: Column, position: int) -> Column:
    """The 1-based ``position``-th element of split fields, or null past the end."""
    return F.try_element_at(fields, F.lit(position))


def has_fields(line: Column | str, count: int) -> Column:
    """Whether the line has at least ``count`` comma-separated fields; scanning stops at the
    ``count - 1``-th comma, and byte lengths are known without decoding."""
    c = _c(line)
    if count <= 1:
        return F.lit(True)
    return F.octet_length(F.substring_index(c, ",", count - 1)) < F.octet_length(c)


def nth_field(line: Column | str, position: int) -> Column:
    """The ``position``-th (1-based) comma-separated field; only meaningful when the line has
    at least that many fields (see ``has_fields``)."""
    return F.substring_index(F.substring_index(_c(line), ",", position), ",", -1)


def last_field(line: Column | str) -> Column:
    """The text after the last comma (the whole line when it has none)."""
    return F.substring_index(_c(line), ",", -1)


def finite_decimal(text: Column) -> Column:
    """The double value of a plain decimal text such as ``7``, ``12.5`` or ``-3e2``; null for
    anything else, including ``NaN``, ``Infinity``, values overflowing a double, padded text
    and Java suffixes like ``1d``.

    Only sign, digit, point and exponent characters may appear and the text must cast to a
    finite double; together these accept exactly the plain decimal numbers.
    """
    value = text.try_cast("double")
    plain = (F.octet_length(text) > 0) & (F.octet_length(F.translate(text, "0123456789.+-eE", "")) == 0)
    return F.when(plain & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def strict_datetime(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (24-hour clock) read as UTC into a ``TIMESTAMP``.

    Exactly 19 characters with two-digit fields and a real calendar time; anything else,
    including a trailing carriage return, a ``T`` separator or ``2026-02-30``, is null.
    """
    parsed = F.try_to_timestamp(text, F.lit(DATETIME_FORMAT))
    utc = parsed if session_is_utc() else as_instant(parsed.cast("timestamp_ntz"))
    return F.when(F.octet_length(text) == 19, utc)


def strict_date(text: Column) -> Column:
    """``yyyy-MM-dd`` as UTC midnight in a ``TIMESTAMP``; any other text, or an impossible date,
    is null."""
    ok = F.coalesce(text.rlike(DATE_PATTERN), F.lit(False))
    parts = [F.substring(text, pos, length).cast("int") for pos, length in ((1, 4), (6, 2), (9, 2))]
    made = F.try_make_timestamp(*parts, F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(ok, made)
