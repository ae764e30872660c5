"""Cohort summaries of the feature table and their collapse to Bernoulli trials."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import decimal_to_double, exact_sum, round_half_away

COHORT_COLUMNS = ("total_users", "avg_income", "avg_hospital_cost", "total_txn_fraud_flags")


def _exact_mean(column: str) -> F.Column:
    return decimal_to_double(exact_sum(F.col(column))) / F.count(F.lit(1))


def cohort_summary(
    features: DataFrame,
    by: list[str] | None = None,
    label: str = "is_fraud_risk",
    income: str = "annual_income",
    cost: str = "total_hospital_cost",
    flags: str = "fraud_flags",
) -> DataFrame:
    """Per group and label: user count, mean income and mean hospital cost
    (rounded to two decimals, halves away from zero) and total fraud flags.

    Rows come ordered by the ``by`` columns, then with the risky cohort first.
    Means use exact sums, so they do not depend on partitioning.
    """
    keys = list(by or []) + [label]
    summary = features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_users"),
        round_half_away(_exact_mean(income)).alias("avg_income"),
        round_half_away(_exact_mean(cost)).alias("avg_hospital_cost"),
        F.sum(F.col(flags).cast("long")).alias("total_txn_fraud_flags"),
    )
    order = [F.col(c).asc_nulls_last() for c in (by or [])] + [F.col(label).desc_nulls_last()]
    return summary.orderBy(*order)


def trial_counts(cohorts: DataFrame, by: list[str] | None = None, label: str = "is_fraud_risk", users: str = "total_users") -> DataFrame:
    """Collapse cohorts into trials, successes (users of the true cohort) and failures.

    Without ``by`` this is one row, 0, 0, 0 when there are no cohorts.
    """
    keys = list(by or [])
    agg = (cohorts.groupBy(*keys) if keys else cohorts).agg(
        F.coalesce(F.sum(F.col(users)), F.lit(0)).cast("long").alias("trials"),
        F.coalesce(F.sum(F.when(F.col(label), F.col(users)).otherwise(0)), F.lit(0)).cast("long").alias("successes"),
    )
    return agg.select(*keys, "trials", "successes", (F.col("trials") - F.col("successes")).alias("failures"))


# The cohort comparison as SQL over a written feature table; ``{table}`` is a
# Parquet path. Catalyst plans it like the DataFrame version: only the four
# columns it names are read from the files.
COHORT_SUMMARY_SQL = """
SELECT is_fraud_risk,
       COUNT(*) AS total_users,
       round(CAST(CAST(SUM(CAST(annual_income AS DECIMAL(38, 6))) AS STRING) AS DOUBLE) / COUNT(*) * 100) / 100 AS avg_income,
       round(CAST(CAST(SUM(CAST(total_hospital_cost AS DECIMAL(38, 6))) AS STRING) AS DOUBLE) / COUNT(*) * 100) / 100 AS avg_hospital_cost,
       SUM(fraud_flags) AS total_txn_fraud_flags
FROM parquet.`{table}`
GROUP BY is_fraud_risk
ORDER BY is_fraud_risk DESC
"""


def cohort_summary_sql(spark, feature_table_path: str) -> DataFrame:
    """Run the cohort comparison in Spark SQL directly on a Parquet feature table."""
    if "`" in feature_table_path:
        raise ValueError("the table path may not contain a backtick")
    return spark.sql(COHORT_SUMMARY_SQL.format(table=feature_table_path))
