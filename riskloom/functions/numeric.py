"""Numeric column helpers: NaN handling, exact sums, rounding and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is summed as a fixed-point decimal: the total is exact, so it does not
# depend on how rows are split across partitions or in which order they meet.
# Six decimals keep every cent exact for values up to about 9e9 per row.
EXACT_SUM_TYPE = "decimal(38,6)"


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def exact_sum(c: Column) -> Column:
    """Order-independent sum of a double column (NaN skipped like null).

    The result is a decimal; finish it with :func:`decimal_to_double`.
    """
    return F.sum(nan_to_null(c).cast(EXACT_SUM_TYPE))


def decimal_to_double(c: Column) -> Column:
    """Correctly rounded double of a decimal, via its exact text."""
    return c.cast("string").cast("double")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def round_half_away(c: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero, as SQL engines do."""
    scale = 10.0**digits
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def round_rate_half_even(c: Column, digits: int = 2) -> Column:
    """Round a rate from its exact binary value, ties to even (so 0.125 gives 0.12).

    Uses ``format_number``, which rounds the exact double; only suitable for
    values below 1000, which have no thousands separator.
    """
    return F.format_number(c, digits).cast("double")


def format_percent(c: Column, digits: int = 2) -> Column:
    """Render a rate as a percentage such as ``2.45%``."""
    return F.concat(F.regexp_replace(F.format_number(c * F.lit(100.0), digits), ",", ""), F.lit("%"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, 0 where the ratio is undefined."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))
