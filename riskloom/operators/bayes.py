"""Beta-Binomial estimates of a risk rate: conjugate update, means and
equal-tailed credible intervals, one estimate per row of the input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.beta import beta_quantile
from riskloom.functions.numeric import format_percent

PRIOR_ALPHA = 1.0
PRIOR_BETA = 99.0

# Row labels of the posterior report, in report order.
REPORT_METRICS = ("Prior Baseline", "Posterior Estimate", "Credible Interval Lower", "Credible Interval Upper")


def _check_prior(alpha: float, beta: float) -> None:
    if not (alpha > 0 and beta > 0):
        raise ValueError(f"prior parameters must be positive, got alpha={alpha}, beta={beta}")


def beta_posterior(trials: DataFrame, alpha: float = PRIOR_ALPHA, beta: float = PRIOR_BETA, keep: list[str] | None = None) -> DataFrame:
    """Conjugate update of Beta(alpha, beta) by ``successes`` and ``failures``.

    Returns prior and posterior parameters and means; ``keep`` columns of the
    input are carried in front.
    """
    _check_prior(alpha, beta)
    a, b = F.lit(float(alpha)), F.lit(float(beta))
    post_a = a + F.col("successes").cast("double")
    post_b = b + F.col("failures").cast("double")
    return trials.select(
        *(keep or []),
        a.alias("prior_alpha"),
        b.alias("prior_beta"),
        post_a.alias("posterior_alpha"),
        post_b.alias("posterior_beta"),
        (a / (a + b)).alias("prior_mean"),
        (post_a / (post_a + post_b)).alias("posterior_mean"),
    )


def with_credible_interval(
    posterior: DataFrame,
    level: float = 0.95,
    alpha_col: str = "posterior_alpha",
    beta_col: str = "posterior_beta",
    lower: str = "lower",
    upper: str = "upper",
) -> DataFrame:
    """Add the equal-tailed ``level`` interval of Beta(alpha_col, beta_col)."""
    if not 0 < level < 1:
        raise ValueError("level must lie strictly between 0 and 1")
    tail = (1.0 - level) / 2.0
    a, b = F.col(alpha_col), F.col(beta_col)
    return posterior.withColumns({lower: beta_quantile(tail, a, b), upper: beta_quantile(1.0 - tail, a, b)})


def credible_interval(posterior: DataFrame, level: float = 0.95) -> DataFrame:
    """One row per posterior: credible_level, lower and upper."""
    return with_credible_interval(posterior, level).select(
        F.lit(float(level)).alias("credible_level"), "lower", "upper"
    )


def posterior_report(posterior: DataFrame, level: float = 0.95) -> DataFrame:
    """The four-row report: prior mean, posterior mean and both credible bounds, in that order."""
    stats = with_credible_interval(posterior, level)
    pairs = ", ".join(
        f"{i}, '{name}', {col}"
        for i, (name, col) in enumerate(zip(REPORT_METRICS, ("prior_mean", "posterior_mean", "lower", "upper")))
    )
    return (
        stats.select(F.expr(f"stack(4, {pairs}) as (_ord, metric, value)"))
        .orderBy("_ord")
        .select("metric", F.col("value").cast("double"))
    )


def posterior_percentages(report: DataFrame) -> DataFrame:
    """Add each rate written as a percentage with two decimals, e.g. ``2.45%``."""
    return report.withColumn("percent", format_percent(F.col("value")))


def rate_by_group(labelled: DataFrame, group_key: F.Column, label: str = "is_fraud_risk", alpha: float = PRIOR_ALPHA, beta: float = PRIOR_BETA, level: float = 0.95) -> DataFrame:
    """Per group: users, risky users, posterior parameters and mean and the credible bounds.

    Rows with an unknown label are left out.
    """
    counted = (
        labelled.where(F.col(label).isNotNull())
        .groupBy(group_key.alias("group_key"))
        .agg(
            F.count(F.lit(1)).alias("users"),
            F.count(F.when(F.col(label), F.lit(1))).alias("risky_users"),
        )
        .withColumns({"successes": F.col("risky_users"), "failures": F.col("users") - F.col("risky_users")})
    )
    posterior = beta_posterior(counted, alpha, beta, keep=["group_key", "users", "risky_users"])
    return with_credible_interval(posterior, level, lower="ci_lower", upper="ci_upper").select(
        "group_key",
        F.col("users").cast("long"),
        F.col("risky_users").cast("long"),
        "posterior_alpha",
        "posterior_beta",
        "posterior_mean",
        "ci_lower",
        "ci_upper",
    )
