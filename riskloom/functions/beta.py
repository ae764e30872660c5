"""Quantiles of the Beta distribution as a column expression.

Spark SQL has no Beta quantile, so it is found by bisection on the regularised
incomplete Beta function, which commons-math (shipped with Spark) evaluates.
Everything runs on executors, one evaluation per row and step.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bisection starts from mean +/- 7 standard deviations (clipped to [0, 1]).
# By Chebyshev's inequality the 2.5% and 97.5% quantiles lie within 6.33
# standard deviations of the mean, so the bracket always holds them; 64
# halvings then leave an interval below 1e-18 standard deviations, far
# inside 1e-9 relative for any Beta quantile between those levels.
BISECTION_STEPS = 64
BRACKET_SDS = 7.0


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b), the Beta(a, b) cumulative distribution at x."""
    return F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        a.cast("double"),
        b.cast("double"),
    ).cast("double")


def beta_quantile(p: float, a: Column, b: Column, steps: int = BISECTION_STEPS) -> Column:
    """The x in [0, 1] with I_x(a, b) = p; null when a or b is null or not positive.

    The bracket argument holds for 0.025 <= p <= 0.975; other levels start
    from [0, 1].
    """

    def step(acc: Column, _i: Column) -> Column:
        mid = (acc["lo"] + acc["hi"]) / 2.0
        below = regularized_beta(mid, a, b) < F.lit(p)
        return F.when(below, F.struct(mid.alias("lo"), acc["hi"].alias("hi"))).otherwise(
            F.struct(acc["lo"].alias("lo"), mid.alias("hi"))
        )

    if 0.025 <= p <= 0.975:
        mean = a / (a + b)
        sd = F.sqrt(a * b / ((a + b) * (a + b) * (a + b + F.lit(1.0))))
        lo = F.greatest(F.lit(0.0), mean - F.lit(BRACKET_SDS) * sd)
        hi = F.least(F.lit(1.0), mean + F.lit(BRACKET_SDS) * sd)
    else:
        lo, hi = F.lit(0.0), F.lit(1.0)
    start = F.struct(lo.cast("double").alias("lo"), hi.cast("double").alias("hi"))
    quantile = F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step, lambda acc: (acc["lo"] + acc["hi"]) / 2.0)
    valid = a.isNotNull() & b.isNotNull() & (a > 0) & (b > 0)
    return F.when(valid, quantile)
