"""Streaming roll-ups, feature table, cohort summary and posterior report.

Transactions and visits are mapped onto one fact shape and unioned, so one
stateful aggregation keeps every user's running totals. Amounts are summed as
exact decimals, which makes the totals independent of batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.numeric import EXACT_SUM_TYPE, decimal_to_double, nan_to_null, round_half_away
from riskloom.operators import bayes, cohorts
from riskloom.operators.incremental import as_features, user_state
from riskloom.sources import sinks, tables
from riskloom.streaming.common import latest_per_key, read_batches, run_until_caught_up, table_stream, use_disk_state, write_batch


def _dec(c):
    return nan_to_null(c).cast(EXACT_SUM_TYPE)


def transaction_facts(stream: DataFrame) -> DataFrame:
    return stream.select(
        "user_id",
        _dec(F.col("amount")).alias("spent"),
        F.when(F.col("transaction_id").isNotNull(), 1).otherwise(0).cast("long").alias("txn_rows"),
        F.col("is_fraud").cast("long").alias("fraud_flags"),
        F.lit(None).cast(EXACT_SUM_TYPE).alias("cost"),
        F.lit(0).cast("long").alias("visit_rows"),
    )


def visit_facts(stream: DataFrame) -> DataFrame:
    return stream.select(
        "user_id",
        F.lit(None).cast(EXACT_SUM_TYPE).alias("spent"),
        F.lit(0).cast("long").alias("txn_rows"),
        F.lit(None).cast("long").alias("fraud_flags"),
        _dec(F.col("hospital_cost")).alias("cost"),
        F.lit(1).cast("long").alias("visit_rows"),
    )


def running_totals(facts: DataFrame) -> DataFrame:
    """Per-user running totals; null sums mean no value has arrived yet."""
    return (
        facts.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sum("spent").alias("spent"),
            F.sum("txn_rows").alias("txn_count"),
            F.sum("fraud_flags").alias("fraud_flags"),
            F.sum("cost").alias("cost"),
            F.sum("visit_rows").alias("visit_count"),
        )
    )


def _run_totals(spark: SparkSession, facts: DataFrame, out: str, name: str, on_batch=None) -> str:
    use_disk_state(spark)
    changes = f"{out}/{name}_changes"

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)
        if on_batch is not None:
            on_batch(batch_id)

    writer = running_totals(facts).writeStream.outputMode("update").foreachBatch(publish)
    run_until_caught_up(writer, f"{out}/_checkpoints/{name}")
    return changes


TOTALS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("spent", T.DecimalType(38, 6)),
        T.StructField("txn_count", T.LongType()),
        T.StructField("fraud_flags", T.LongType()),
        T.StructField("cost", T.DecimalType(38, 6)),
        T.StructField("visit_count", T.LongType()),
    ]
)


def _current_totals(spark: SparkSession, changes: str) -> DataFrame:
    return latest_per_key(read_batches(spark, changes, TOTALS_SCHEMA), ["user_id"])


def transaction_rollup_stream(spark: SparkSession, landing_dir: str, out: str) -> DataFrame:
    """Per-user transaction totals kept current as transactions stream in; the
    published upserts are merged on read."""
    changes = _run_totals(spark, transaction_facts(table_stream(spark, landing_dir, "card_transactions")), out, "transactions")
    current = _current_totals(spark, changes)
    return current.select(
        "user_id",
        F.coalesce(decimal_to_double(F.col("spent")), F.lit(0.0)).alias("total_spent"),
        F.col("txn_count").cast("long"),
        F.coalesce(F.col("fraud_flags"), F.lit(0)).cast("long").alias("fraud_flags"),
    )


def visit_rollup_stream(spark: SparkSession, landing_dir: str, out: str) -> DataFrame:
    """Per-user hospital cost and visit counts kept current as visits stream in."""
    changes = _run_totals(spark, visit_facts(table_stream(spark, landing_dir, "hospital_visits")), out, "visits")
    current = _current_totals(spark, changes)
    return current.select(
        "user_id",
        F.coalesce(decimal_to_double(F.col("cost")), F.lit(0.0)).alias("total_hospital_cost"),
        F.col("visit_count").cast("long"),
    )


def _all_facts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return transaction_facts(table_stream(spark, landing_dir, "card_transactions")).unionByName(
        visit_facts(table_stream(spark, landing_dir, "hospital_visits"))
    )


def _current_features(spark: SparkSession, profiles_dir: str, out: str) -> DataFrame:
    totals = _current_totals(spark, f"{out}/facts_changes")
    return as_features(user_state(tables.users(spark, profiles_dir), totals))


def feature_table_stream(spark: SparkSession, landing_dir: str, profiles_dir: str, out: str, after_batch=None) -> DataFrame:
    """Maintain the feature table from streaming facts and static profiles.

    Each micro-batch appends the new totals of the users it changed, in a folder
    of its own that a replay doesn't write again. Reading takes every user's
    newest totals."""
    _run_totals(spark, _all_facts(spark, landing_dir), out, "facts", on_batch=after_batch)
    return _current_features(spark, profiles_dir, out)


def cohort_summary_stream(spark: SparkSession, landing_dir: str, profiles_dir: str, out: str) -> DataFrame:
    """Keep the risky-versus-rest summary current: facts are labelled with their
    user's cohort as they arrive, and only per-cohort sums are kept in state."""
    use_disk_state(spark)
    users = tables.users(spark, profiles_dir)
    labels = users.select("user_id", F.coalesce(F.col("is_fraud_risk"), F.lit(False)).alias("is_fraud_risk"))
    income = F.col("annual_income")
    base = users.select(
        F.coalesce(F.col("is_fraud_risk"), F.lit(False)).alias("is_fraud_risk"),
        F.when(income.isNull() | F.isnan(income), F.lit(0.0)).otherwise(income).cast(EXACT_SUM_TYPE).alias("_income"),
    ).groupBy("is_fraud_risk").agg(F.count(F.lit(1)).alias("total_users"), F.sum("_income").alias("income"))
    base = spark.createDataFrame(base.collect(), base.schema)  # one row per cohort
    facts = _all_facts(spark, landing_dir).join(labels, "user_id")
    per_cohort = facts.groupBy("is_fraud_risk").agg(F.sum("cost").alias("cost"), F.sum("fraud_flags").alias("fraud_flags"))
    changes = f"{out}/cohort_changes"
    reports = f"{out}/cohort_summary"

    def summary(latest: DataFrame) -> DataFrame:
        joined = base.join(latest, "is_fraud_risk", "left")
        users_n = F.col("total_users")
        return joined.select(
            "is_fraud_risk",
            users_n.cast("long").alias("total_users"),
            round_half_away(decimal_to_double(F.col("income")) / users_n).alias("avg_income"),
            round_half_away(F.coalesce(decimal_to_double(F.col("cost")), F.lit(0.0)) / users_n).alias("avg_hospital_cost"),
            F.coalesce(F.col("fraud_flags"), F.lit(0)).cast("long").alias("total_txn_fraud_flags"),
        ).orderBy(F.desc("is_fraud_risk"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, changes, batch_id)
        latest = latest_per_key(spark.read.parquet(changes), ["is_fraud_risk"])
        tag = f"batch-{batch_id}"
        if tag not in sinks.committed_tags(spark, reports):
            sinks.write_versioned(spark, summary(latest).coalesce(1), reports, tag)

    run_until_caught_up(per_cohort.writeStream.outputMode("update").foreachBatch(publish), f"{out}/_checkpoints/cohorts")
    if not sinks.committed_versions(spark, reports):
        sinks.write_versioned(spark, summary(spark.createDataFrame([], "is_fraud_risk boolean, cost decimal(38,6), fraud_flags long")).coalesce(1), reports, "empty")
    return sinks.read_versioned(spark, reports).orderBy(F.desc("is_fraud_risk"))


def risk_posterior_stream(spark: SparkSession, landing_dir: str, profiles_dir: str, out: str) -> DataFrame:
    """Rewrite the posterior report after every batch of the streaming feature table."""
    reports = f"{out}/posterior_report"

    def report(batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if tag in sinks.committed_tags(spark, reports):
            return
        summary = cohorts.cohort_summary(_current_features(spark, profiles_dir, out).withColumn("total_hospital_cost", F.lit(0.0)))
        posterior = bayes.beta_posterior(cohorts.trial_counts(summary))
        ordered = bayes.posterior_report(posterior).withColumn("_ord", F.monotonically_increasing_id())
        sinks.write_versioned(spark, ordered.coalesce(1), reports, tag)

    feature_table_stream(spark, landing_dir, profiles_dir, out, after_batch=report)
    if not sinks.committed_versions(spark, reports):
        report(-1)
    return sinks.read_versioned(spark, reports).orderBy("_ord").drop("_ord")
