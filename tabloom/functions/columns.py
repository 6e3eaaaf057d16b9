"""Scalar column expressions of the feature pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# year-month-dayThour:minute:secondZ, every field but the year one or two digits wide.
PAY_DATE_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z\z"


def parse_literal_z_timestamp(text: Column) -> Column:
    """Parse ``Y-M-DTH:M:SZ`` text as a zone-less timestamp; anything else gives null.

    ``Z`` is taken literally (no zone shift), fields may be unpadded, and impossible
    dates or times (February 30, hour 24, second 60) give null instead of raising.
    """
    def between(start: str, nth: int, end: str) -> Column:
        """What stands after the ``nth`` last ``start`` and before the next ``end``."""
        return F.substring_index(F.substring_index(text, start, -nth), end, 1).try_cast("int")

    # one regular expression a row; once it matches, the separators tell where the fields are
    ok = text.rlike(PAY_DATE_PATTERN)
    y, mo, d = between("-", 3, "-"), between("-", 2, "-"), between("-", 1, "T")
    h, mi, s = between("T", 1, ":"), between(":", 2, ":"), between(":", 1, "Z")
    in_range = (y >= 1) & (h < 24) & (mi < 60) & (s < 60)
    return F.when(ok & in_range, F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(16,6)")))


def zero_if_missing(col: Column) -> Column:
    """Null (and, for numbers, 0) become 0 as a double."""
    return F.coalesce(col.cast("double"), F.lit(0.0))


def composite_key(cols: Sequence[Column], null_text: str = "None", sep: str = "_") -> Column:
    """Join parts with ``sep``; a null part is written as ``null_text``, '' stays empty."""
    return F.concat_ws(sep, *[F.coalesce(c, F.lit(null_text)) for c in cols])


def clamp_below(col: Column, lo: float = 1.0) -> Column:
    """``max(col, lo)`` that keeps null as null."""
    return F.when(col < lo, F.lit(lo)).otherwise(col)


def argmax_first(values: Column) -> Column:
    """0-based index of the largest array element; the first wins a tie."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
