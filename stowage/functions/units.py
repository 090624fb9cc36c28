"""Sizes in presentation units and exactly rounded ratios.

* terabytes: bytes / 10^12 to one decimal, halves away from zero;
* ``'P - Q'`` text: bytes / 10^15 to two decimals and bytes / 2^50 to one
  decimal, halves away from zero, each the shortest decimal text with at
  least one digit after the point;
* readable sizes: divide by 1024 while the magnitude is at least 1024 (at most
  eight times), one decimal, halves to even;
* replication ratios: true division to two decimals, halves to even, NULL for a
  zero or NULL denominator.

Rounding never goes through a double.  A 64-bit byte count divided by 10^12,
10^15 or 2^50 is exact at the 17 decimal places Spark keeps for that
quotient (a quotient by 2^50 that is not exactly half-way lies at least
1.7e-16 from it), so ``round`` on the decimal quotient is exact.  Ratios and
readable sizes are rounded by the exact remainder of a decimal division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Units of readable sizes: 1024-based steps labelled B to ZB, then YiB.
READABLE_UNITS = ("B", "KB", "MB", "GB", "TB", "PB", "EB", "ZB", "YiB")

TERA = 10**12
PETA = 10**15
PEBI = 2**50

def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _half_even(num: Column, den: Column, scale: int) -> Column:
    """``num * scale / den`` of 64-bit integers, rounded to an integer with
    halves to even.  Every step is exact: the remainder decides how to round."""
    a, b = F.abs(num.cast("decimal(20,0)")) * F.lit(Decimal(scale)), F.abs(den.cast("decimal(20,0)"))
    r = a % b
    q = ((a - r) / b).cast("decimal(24,0)")
    up = (r * 2 > b) | ((r * 2 == b) & (q % 2 == 1))
    rounded = q + F.when(up, F.lit(Decimal(1))).otherwise(F.lit(Decimal(0)))
    return F.when((num < 0) != (den < 0), -rounded).otherwise(rounded)


def _quotient(size: Column, den: int, digits: int) -> Column:
    """``size / den`` rounded half away from zero, as a decimal."""
    exact = size.cast("decimal(20,0)") / F.lit(Decimal(den))
    return F.round(exact, digits)


def _shortest_text(value: Column, digits: int) -> Column:
    """Decimal text with trailing zeros removed down to one fraction digit."""
    text = value.cast("string")
    for _ in range(digits - 1):
        text = F.when(text.endswith("0"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)
    return text


def ratio(num, den, digits: int = 2) -> Column:
    """``num / den`` as true division, rounded half to even; NULL when ``den``
    is 0 or NULL."""
    num, den = _col(num).cast("bigint"), _col(den).cast("bigint")
    den = F.nullif(den, F.lit(0).cast("bigint"))
    return (_half_even(num, den, 10**digits) / F.lit(Decimal(10**digits))).cast("double")


def terabytes(size, digits: int = 1) -> Column:
    """Bytes / 10^12, rounded half away from zero."""
    return _quotient(_col(size), TERA, digits).cast("double")


def pb_pib_text(size) -> Column:
    """``'P - Q'``: bytes / 10^15 to two decimals and bytes / 2^50 to one
    decimal, halves away from zero; NULL stays NULL."""
    size = _col(size)
    pb = _shortest_text(_quotient(size, PETA, 2), 2)
    pib = _shortest_text(_quotient(size, PEBI, 1), 1)
    return F.concat(pb, F.lit(" - "), pib)


def with_readable_size(df: DataFrame, size: str, out: str, units=READABLE_UNITS) -> DataFrame:
    """Add column ``out``: readable text of the 64-bit byte count ``size``,
    such as ``1023.0 B``, ``1.0 KB`` or ``1.2 KB``.

    The number of 1024 steps and the divisor are computed once as columns of
    their own, so the exact rounding refers to them instead of repeating
    their expressions.  A 64-bit size needs at most six divisions, so the
    divisor ``1024**steps`` fits in 64 bits.
    """
    value = F.col(size).cast("bigint")
    powers = [j for j in range(1, len(units)) if 1024**j < 2**63]
    steps = F.lit(0)
    for j in powers:
        steps = steps + F.when((F.col("_value") >= 1024**j) | (F.col("_value") <= -(1024**j)), 1).otherwise(0)
    divisor = F.lit(1).cast("bigint")
    for j in powers:
        divisor = F.when(F.col("_steps") == j, F.lit(1024**j).cast("bigint")).otherwise(divisor)
    v, d = F.col("_value"), F.col("_divisor")
    tenths = _half_even(v, d, 10)
    text = (tenths / F.lit(Decimal(10))).cast("decimal(21,1)").cast("string")
    unit = F.element_at(F.array(*[F.lit(u) for u in units]), F.col("_steps") + 1)
    return (
        df.withColumn("_value", value)
        .withColumn("_steps", steps)
        .withColumn("_divisor", divisor)
        .withColumn(out, F.when(v.isNotNull(), F.concat(text, F.lit(" "), unit)))
        .drop("_value", "_steps", "_divisor")
    )
