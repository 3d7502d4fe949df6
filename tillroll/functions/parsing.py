"""Column functions that type the text fields of receipts.

All parsing is strict and NULL-safe: text that is not exactly in the expected
form becomes NULL instead of failing the job, whether ANSI mode is on or off.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.schemas import PURCHASE_DATE_FORMAT

# A plain decimal number: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Rejects NaN, Infinity, 1d, 0x10.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The same without an exponent, for the grouped (thousands) reading.
_DECIMAL_NO_EXP = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# dd/MM/yyyy HH:mm:ss with every part zero-padded.
_DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_EDGE_SPACE = r"^\s+|\s+$"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal_comma(c: Column | str, thousands: str | None = None) -> Column:
    """Decimal-comma text to double.

    Default: every comma becomes a dot, edge white space is trimmed, and the
    result must be a plain decimal number ('2,75' -> 2.75, '1.234' -> 1.234,
    '1.234,56' -> NULL).  With ``thousands='.'`` the dots are dropped first
    ('1.234,56' -> 1234.56, '1.234' -> 1234.0).
    """
    text = _as_col(c)
    if thousands is None:
        cleaned = F.regexp_replace(F.regexp_replace(text, ",", "."), _EDGE_SPACE, "")
        pattern = _DECIMAL
    elif thousands == ".":
        trimmed = F.regexp_replace(text, _EDGE_SPACE, "")
        cleaned = F.regexp_replace(F.regexp_replace(trimmed, r"\.", ""), ",", ".")
        pattern = _DECIMAL_NO_EXP
    else:
        raise ValueError(f"unsupported thousands separator: {thousands!r}")
    return F.when(cleaned.rlike(pattern), cleaned.try_cast("double"))


def parse_day_first_timestamp(c: Column | str, fmt: str = PURCHASE_DATE_FORMAT) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text to a timestamp; anything else is NULL.

    Impossible dates (31 February), unpadded parts, ISO order, date-only text
    and trailing offsets all give NULL.  The wall-clock time is read in the
    session time zone, which the jobs pin to UTC.
    """
    text = _as_col(c)
    parsed = F.try_to_timestamp(text, F.lit(fmt))
    if fmt == PURCHASE_DATE_FORMAT:
        return F.when(text.rlike(_DAY_FIRST), parsed)
    return parsed
