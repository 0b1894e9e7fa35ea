"""Number parsing, bounding and exact rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number as written in the landed CSV and JSON text: optional sign, digits with an
# optional fraction, optional exponent. NaN, Infinity, dashes and text with spaces do not match.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Decimal type for exact sums. Values that it cannot hold exactly make their group use plain doubles.
EXACT_TYPE = "decimal(28,14)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal_text(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_TEXT_PATTERN)


def decimal_number(c: Column | str, exact: bool = False) -> Column:
    """Parse decimal text to double (or to an exact decimal); anything else gives NULL, never an error."""
    col = _col(c)
    return F.when(is_decimal_text(col), col.try_cast(EXACT_TYPE if exact else "double"))


def bounded(c: Column | str, lo: float = -1e6, hi: float = 1e6) -> Column:
    """Values outside [lo, hi] (and NaN) become NULL; both bounds and zero survive."""
    col = _col(c)
    return F.when(col.between(F.lit(lo), F.lit(hi)), col)


def fitting(c: Column) -> Column:
    """The value as an exact decimal, or NULL if the decimal type would change it."""
    value = c.try_cast(EXACT_TYPE)
    return F.when(value.cast("double") == c.cast("double"), value)


def exact_rounded_sum(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: sum rounded half away from zero, exact where every value of the group fits ``EXACT_TYPE``."""
    col = _col(c)
    value = fitting(col)
    return F.when(F.count(value) == F.count(col), round_half_away(F.sum(value), digits)).otherwise(F.round(F.sum(col.cast("double")), digits))


def round_half_away(c: Column | str, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double.

    Spark's ``round`` on a decimal is exact (HALF_UP on the magnitude), unlike rounding a double,
    whose binary value may sit just below a decimal tie.
    """
    return F.round(_col(c), digits).cast("double")


def exact_rounded_mean(c: Column | str, digits: int = 2) -> Column:
    """Aggregate: mean rounded half away from zero from the exact mean.

    Doubles parsed from decimal text convert back to the same decimal (shortest representation),
    then ``sum`` of decimals is exact and the division keeps 14 decimals, so ties are decided
    correctly. A group with a value that does not fit uses the mean of doubles; no value is left out.
    """
    col = _col(c)
    value = fitting(col)
    exact = round_half_away(F.sum(value) / F.count(value), digits)
    return F.when(F.count(value) == F.count(col), exact).otherwise(F.round(F.avg(col.cast("double")), digits))
