"""Feature table, cohort summaries and Bayesian risk-rate report.

users ──────────────────┐
transactions ─> roll-up ─┼─> feature table ─> cohort summary ─> trials ─> posterior report
visits ───────> roll-up ─┘
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.operators import around, bayes, cohorts, features, rollups
from riskloom.session import run_dir
from riskloom.sources import sinks, tables

PRIOR_ALPHA = bayes.PRIOR_ALPHA
PRIOR_BETA = bayes.PRIOR_BETA


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled feature table of the raw tables below ``data_dir`` (not written)."""
    return features.build_feature_table(
        tables.users(spark, data_dir), tables.transactions(spark, data_dir), tables.visits(spark, data_dir)
    )


def transaction_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user totals of card transactions, unknown users included."""
    return rollups.transaction_rollup(tables.transactions(spark, data_dir))


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user hospital cost and visit counts, unknown users included."""
    return rollups.visit_rollup(tables.visits(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the feature table and write it as the next version of the
    versioned table ``<output_dir>/feature_table``: readers of the store see
    the new build in place of the earlier one, which is kept, not deleted."""
    out = output_dir or run_dir(spark, "feature_table")
    sinks.write_versioned(spark, feature_frame(spark, data_dir), f"{out}/feature_table")
    return sinks.read_versioned(spark, f"{out}/feature_table")


def spending_around_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's card spending and fraud flags in the 30 days before and after every hospital visit."""
    return around.spending_around_visits(tables.visits(spark, data_dir), tables.transactions(spark, data_dir))


def cohort_summary(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Risky users against the rest, written as CSV with a header for the posterior step."""
    out = sinks.job_folder(spark, "cohort_summary", output_dir)
    summary = cohorts.cohort_summary(feature_frame(spark, data_dir))
    sinks.write_csv(summary, f"{out}/cohort_summary")
    return summary


def cohort_summary_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cohort comparison broken down by customer segment as stored."""
    return cohorts.cohort_summary(feature_frame(spark, data_dir), by=["segment"])


def trial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, risky users and the rest, from the cohort summary."""
    return cohorts.trial_counts(cohorts.cohort_summary(feature_frame(spark, data_dir)))


def _posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    trials = cohorts.trial_counts(cohorts.cohort_summary(feature_frame(spark, data_dir)))
    return bayes.beta_posterior(trials, PRIOR_ALPHA, PRIOR_BETA)


def beta_posterior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prior and posterior Beta parameters and means of the risky-user rate."""
    return _posterior(spark, data_dir)


def credible_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal-tailed 95% credible interval of the risky-user rate."""
    return bayes.credible_interval(_posterior(spark, data_dir), 0.95)


def risk_posterior_from_features(spark: SparkSession, feature_df: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Summarise a written feature table, write the cohort summary and the
    posterior report as CSV, and return both."""
    summary = cohorts.cohort_summary(feature_df)
    sinks.write_csv(summary, f"{out}/cohort_summary")
    summary = spark.read.schema(summary.schema).option("header", True).csv(f"{out}/cohort_summary")
    report = bayes.posterior_report(bayes.beta_posterior(cohorts.trial_counts(summary), PRIOR_ALPHA, PRIOR_BETA))
    sinks.write_csv(report, f"{out}/posterior_report", quote_all=True)
    return summary, report


def risk_posterior(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the feature table, summarise it into cohorts (CSV), and report the
    prior mean, posterior mean and 95% credible bounds (CSV)."""
    out = sinks.job_folder(spark, "risk_posterior", output_dir)
    written = feature_table(spark, data_dir, out)
    _, report = risk_posterior_from_features(spark, written, out)
    return report


def posterior_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The posterior report with each rate also written as a percentage."""
    trials = cohorts.trial_counts(cohorts.cohort_summary(feature_frame(spark, data_dir)))
    report = bayes.posterior_report(bayes.beta_posterior(trials, PRIOR_ALPHA, PRIOR_BETA))
    return bayes.posterior_percentages(report)


def risk_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior risky-user rate and 95% bounds per normalised segment.

    Segments are compared after trimming spaces and lower-casing, so spelling
    variants of one segment pool their users.
    """
    users = tables.users(spark, data_dir)
    rates = bayes.rate_by_group(users, F.lower(F.trim(F.col("segment"))), alpha=PRIOR_ALPHA, beta=PRIOR_BETA)
    return rates.withColumnRenamed("group_key", "segment_key")


def merchant_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant: transactions, fraud-flagged transactions, and the
    posterior fraud rate with 95% bounds under a Beta(1, 99) prior.

    Counts use the latest version of each transaction; rows without a fraud
    flag are left out. Merchant names are compared after trimming spaces and
    lower-casing, so spelling variants of one merchant pool their rows.
    Popular merchants are no problem for the grouping: it aggregates map-side.
    """
    latest = rollups.latest_transactions(tables.transactions(spark, data_dir))
    flagged = latest.where(F.col("is_fraud").isNotNull()).withColumn("is_fraud_risk", F.col("is_fraud") == 1)
    rates = bayes.rate_by_group(flagged, F.lower(F.trim(F.col("merchant"))), alpha=PRIOR_ALPHA, beta=PRIOR_BETA)
    return rates.select(
        F.col("group_key").alias("merchant_key"),
        F.col("users").alias("transactions"),
        F.col("risky_users").alias("fraud_transactions"),
        "posterior_alpha",
        "posterior_beta",
        "posterior_mean",
        "ci_lower",
        "ci_upper",
    )


def channel_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud-flag rate with 95% bounds per payment channel and currency.

    Only the latest version of a transaction counts. Where several rows share an
    id's latest arrival, the id counts once in each group they fall in, and as
    flagged there if any of them is.
    """
    versions = (
        tables.transactions(spark, data_dir)
        .where(F.col("transaction_id").isNotNull())
        .groupBy(
            "transaction_id",
            F.lower(F.trim("channel")).alias("channel"),
            F.upper(F.trim("currency")).alias("currency"),
        )
        .agg(F.max(F.struct("ingested_at", F.coalesce(F.col("is_fraud") == 1, F.lit(False)).alias("flagged"))).alias("last"))
    )
    newest = F.max("last.ingested_at").over(Window.partitionBy("transaction_id"))
    latest = versions.withColumn("newest", newest).where(F.col("last.ingested_at") == F.col("newest"))
    rates = bayes.rate_by_group(
        latest.select(F.struct("channel", "currency").alias("group"), F.col("last.flagged").alias("is_fraud_risk")),
        F.col("group"),
        alpha=PRIOR_ALPHA,
        beta=PRIOR_BETA,
    )
    return rates.select(
        "group_key.channel",
        "group_key.currency",
        F.col("users").alias("transactions"),
        F.col("risky_users").alias("flagged"),
        (F.col("risky_users") / F.col("users")).alias("fraud_rate"),
        "posterior_mean",
        "ci_lower",
        "ci_upper",
    )


def sql_on_parquet(
    spark: SparkSession, data_dir: str, query: str = cohorts.COHORT_SUMMARY_SQL, table_path: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Answer a SQL query on a stored Parquet table and write the answer as CSV.

    ``{table}`` in the query stands for the table's path. By default the feature
    table is stored first, and risky users are compared with the rest.
    """
    out = output_dir or run_dir(spark, "sql_on_parquet")
    if table_path is None:
        table_path = sinks.write_versioned(spark, feature_frame(spark, data_dir), f"{out}/feature_table")
    if "`" in table_path:
        raise ValueError("the table path may not contain a backtick")
    sinks.write_versioned_csv(spark, answer := spark.sql(query.format(table=table_path)), f"{out}/answer")
    return answer
