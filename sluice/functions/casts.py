"""Declared casts of landed text cells.

Each cast returns a pair ``(value, failed)`` of Column expressions: ``value`` is the typed
value (null when the cell is null or the cast fails) and ``failed`` is true exactly when a
present cell does not fit its declared type. Keeping the two apart lets a landing job route
bad rows to quarantine by field name without ever copying the bad value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Integer text: optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Calendar date in ISO form.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# ISO 8601 date-time that carries a zone: 'Z' or a numeric offset with or without colon.
ISO_ZONED = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)\z"
)
# Zone-free 'YYYY-MM-DD HH:MM:SS' text, fractional seconds allowed.
PLAIN_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# Zone-free 'YYYY-MM-DDTHH:MM:SS' text, fractional seconds allowed.
PLAIN_ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _present(c: Column) -> Column:
    return c.isNotNull()


def _pair(c: Column, ok: Column, value: Column) -> tuple[Column, Column]:
    """Value when the text fits, plus a failure flag for a present cell that does not."""
    fits = F.coalesce(ok & value.isNotNull(), F.lit(False))
    return F.when(fits, value), _present(c) & ~fits


def boolean_text(c: Column) -> tuple[Column, Column]:
    """'true' or 'false' in any letter case."""
    low = F.lower(c)
    ok = low.isin("true", "false")
    return _pair(c, ok, low == F.lit("true"))


def decimal_text(c: Column, precision: int = 38, scale: int = 9, strip: bool = False) -> tuple[Column, Column]:
    """Plain or exponent decimal text within ``decimal(precision, scale)``."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "") if strip else c
    ok = t.rlike(DECIMAL_TEXT)
    return _pair(c, ok, t.try_cast(f"decimal({precision},{scale})"))


def integer_text(c: Column, strip: bool = True) -> tuple[Column, Column]:
    """Integer text inside the signed 64-bit range, surrounding white space allowed."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "") if strip else c
    ok = t.rlike(INTEGER_TEXT)
    return _pair(c, ok, t.try_cast("bigint"))


def date_text(c: Column) -> tuple[Column, Column]:
    """'YYYY-MM-DD' calendar dates."""
    ok = c.rlike(ISO_DATE)
    return _pair(c, ok, c.try_cast("date"))


def zoned_timestamp_text(c: Column) -> tuple[Column, Column]:
    """ISO 8601 text that names its zone, converted to a UTC instant."""
    ok = c.rlike(ISO_ZONED)
    norm = F.regexp_replace(F.regexp_replace(c, "[zZ]$", "+00:00"), " ", "T")
    # The cast wants seconds even where the text leaves them out.
    norm = F.regexp_replace(norm, r"(T[0-9]{2}:[0-9]{2})([+-])", "$1:00$2")
    return _pair(c, ok, norm.try_cast("timestamp"))


def plain_timestamp(c: Column, pattern: str = PLAIN_DATETIME) -> Column:
    """Zone-free date-time text read as UTC; null when the text does not fit."""
    return F.when(c.rlike(pattern), F.regexp_replace(c, " ", "T").try_cast("timestamp"))


def sorted_failures(flags: dict[str, Column]) -> Column:
    """Array of the names whose failure flag is true, sorted ascending, no duplicates."""
    names = [F.when(flag, F.lit(name)) for name, flag in sorted(flags.items())]
    return F.array_compact(F.array(*names))
