"""The number grammar of feed text and the JVM text form of doubles."""

from __future__ import annotations

import decimal
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# A long: optional sign and digits only, no white space.  ``\z`` is the very
# end of the text, so "12\n" is not a long.
LONG_PATTERN = r"\A[+-]?[0-9]+\z"
# A decimal: digits with an optional point, or a point and digits, with an
# optional exponent.  No white space, no NaN or Infinity.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Words the JVM prints for non-finite doubles; accepted in indicator values.
SPECIAL_DOUBLES = ["NaN", "Infinity", "-Infinity"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_long(text: Column | str) -> Column:
    """The text as a 64-bit long, or null if it is not one (overflow included)."""
    t = _col(text)
    return F.when(t.rlike(LONG_PATTERN), t.try_cast("bigint"))


def as_decimal(text: Column | str) -> Column:
    """The text as a double when it matches the decimal grammar, else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def as_double_or_special(text: Column | str) -> Column:
    """Like :func:`as_decimal`, also accepting NaN, Infinity and -Infinity."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN) | t.isin(*SPECIAL_DOUBLES), t.try_cast("double"))


def _jvm_text(x: float) -> str:
    """Shortest round-trip digits laid out as the JVM prints a double."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    magnitude = abs(x)
    if 1e-3 <= magnitude < 1e7:
        # Python's repr is positional here, with ".0" on whole numbers.
        return repr(x)
    sign, digits, exponent = decimal.Decimal(repr(magnitude)).as_tuple()
    digits = list(digits)
    while len(digits) > 1 and digits[-1] == 0:
        digits.pop()
        exponent += 1
    power = len(digits) - 1 + exponent
    mantissa = str(digits[0]) + "." + ("".join(map(str, digits[1:])) or "0")
    return ("-" if x < 0 else "") + mantissa + "E" + str(power)


def _jvm_text_batch(values: pd.Series) -> pd.Series:
    return pd.Series([_jvm_text(v) for v in values.astype("float64").tolist()], index=values.index)


def java_double_text(value: Column | str) -> Column:
    """A double as text: the shortest digits that read back as the same double,
    at least one digit after the point, and ``d.dddE<n>`` below 0.001 or from
    10^7 up in magnitude (``1.0E7``, ``1.0E-4``).  Null stays null.

    Spark's own cast prints through the JVM, which is not always shortest
    (``1.0E23`` comes out as ``9.999999999999999E22``), so the text is built in
    Arrow batches on the executors.
    """
    from pyspark.sql import SparkSession

    from tickwise.session import ship_package

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)
    v = _col(value)
    batch = F.pandas_udf(_jvm_text_batch, "string")
    return F.when(v.isNotNull(), batch(v))
