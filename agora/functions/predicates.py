"""Column predicates: typed equality against caller values and a LIKE that
folds case for ASCII letters only."""

from __future__ import annotations

import re
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = re.compile(r"[+-]?\d+")
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"
_LONG_MIN, _LONG_MAX = -(1 << 63), (1 << 63) - 1


class NoMatch:
    """A caller value that can never equal a value of the column's type."""


NO_MATCH = NoMatch()


def coerce_value(value: Any, dtype: T.DataType) -> Any:
    """Convert a caller value to ``dtype`` only when the conversion is exact.

    For 64-bit integer columns the text ``'3'``, the integer 3 and the float
    3.0 all give 3, while ``'abc'``, ``3.5`` or an out-of-range number give
    ``NO_MATCH``.  String columns compare against the value's text."""
    if value is None:
        return None
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        if isinstance(value, bool):
            return NO_MATCH
        if isinstance(value, int):
            out = value
        elif isinstance(value, float):
            if not value.is_integer():
                return NO_MATCH
            out = int(value)
        elif isinstance(value, str) and _INTEGER_TEXT.fullmatch(value):
            out = int(value)
        else:
            return NO_MATCH
        return out if _LONG_MIN <= out <= _LONG_MAX else NO_MATCH
    if isinstance(dtype, T.StringType):
        return value if isinstance(value, str) else str(value)
    return value


def equals_value(column: str, value: Any, dtype: T.DataType) -> Column:
    """``column = value`` with the value coerced exactly to the column type.
    A NULL value, or one that cannot convert, matches nothing."""
    v = coerce_value(value, dtype)
    if v is None or v is NO_MATCH:
        return F.lit(False)
    return F.col(column) == F.lit(v).cast(dtype)


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; accented and other letters stay as they are."""
    return F.translate(c, _UPPER, _LOWER)


def ascii_like(column: str, pattern: str) -> Column:
    """``column LIKE pattern`` where ``%`` is any run and ``_`` one character,
    A-Z equals a-z, and there is no escape character."""
    folded = pattern.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return ascii_lower(F.col(column)).like(folded)
