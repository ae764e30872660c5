"""Incremental maintenance of the per-user feature table.

The stored table is ordinary Parquet: every user's measures at the start, and
one folder per batch of facts with the sums it adds per user. Measures are exact
decimal sums and counts, so a reader adds them up in any order. A batch costs
what it changes; rows of other users are never rewritten. Each folder is tagged
with its batch id, so repeating a batch is a no-op, and a write that stopped half
way is not read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.numeric import EXACT_SUM_TYPE, decimal_to_double, nan_to_null
from riskloom.sources import sinks

MEASURES = {"spent": "decimal(38,6)", "txn_count": "bigint", "fraud_flags": "bigint", "cost": "decimal(38,6)", "visit_count": "bigint"}
CHANGES_SCHEMA = "user_id bigint, " + ", ".join(f"{name} {kind}" for name, kind in MEASURES.items())
STATE_SCHEMA = CHANGES_SCHEMA + ", annual_income double, is_fraud_risk boolean"


def _zero_dec():
    return F.lit(0).cast(EXACT_SUM_TYPE)


def transaction_delta(transactions: DataFrame) -> DataFrame:
    """Per-user additive measures of a batch of transactions."""
    return (
        transactions.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum(nan_to_null(F.col("amount")).cast(EXACT_SUM_TYPE)), _zero_dec()).alias("spent"),
            F.count("transaction_id").alias("txn_count"),
            F.coalesce(F.sum(F.col("is_fraud").cast("long")), F.lit(0).cast("long")).alias("fraud_flags"),
        )
    )


def visit_delta(visits: DataFrame) -> DataFrame:
    """Per-user additive measures of a batch of visits."""
    return (
        visits.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.coalesce(F.sum(nan_to_null(F.col("hospital_cost")).cast(EXACT_SUM_TYPE)), _zero_dec()).alias("cost"),
            F.count(F.lit(1)).alias("visit_count"),
        )
    )


def user_state(users: DataFrame, *measures: DataFrame) -> DataFrame:
    """Every user with the measures of the given tables, each with one row per user.

    Missing income and measures become 0, a missing label false. Measures of
    unknown users are left out.
    """
    income = F.col("annual_income")
    state = users.select(
        "user_id",
        F.when(income.isNull() | F.isnan(income), F.lit(0.0)).otherwise(income).alias("annual_income"),
        F.coalesce(F.col("is_fraud_risk"), F.lit(False)).alias("is_fraud_risk"),
    )
    for table in measures:
        state = state.join(table, "user_id", "left")
    filled = [F.coalesce(F.col(name), F.lit(0)).cast(kind).alias(name) for name, kind in MEASURES.items()]
    return state.select("user_id", *filled, "annual_income", "is_fraud_risk")


def initial_state(users: DataFrame, transactions: DataFrame, visits: DataFrame) -> DataFrame:
    """State of every user built from scratch."""
    return user_state(users, transaction_delta(transactions), visit_delta(visits))


def as_features(state: DataFrame) -> DataFrame:
    """The feature-table view of the state."""
    return state.select(
        "user_id",
        "annual_income",
        "is_fraud_risk",
        decimal_to_double(F.col("spent")).alias("total_spent"),
        "txn_count",
        "fraud_flags",
        decimal_to_double(F.col("cost")).alias("total_hospital_cost"),
        "visit_count",
    )


def _tag(batch_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_.=-]+", batch_id):
        raise ValueError("batch ids may hold letters, digits and _ . = - only")
    return batch_id


def start_table(spark: SparkSession, folder: str, state: DataFrame) -> None:
    """Store the users and their first measures below ``folder``, unless it has them."""
    if not sinks.committed_versions(spark, f"{folder}/start"):
        sinks.write_versioned(spark, state, f"{folder}/start")


def merge_batch(
    spark: SparkSession, folder: str, batch_id: str, transactions: DataFrame | None = None, visits: DataFrame | None = None
) -> bool:
    """Add one batch of new facts to the table; returns False when it was added before."""
    changes = f"{folder}/changes"
    if _tag(batch_id) in sinks.committed_tags(spark, changes):
        return False
    rows = spark.createDataFrame([], CHANGES_SCHEMA)
    if transactions is not None:
        rows = rows.unionByName(transaction_delta(transactions), allowMissingColumns=True)
    if visits is not None:
        rows = rows.unionByName(visit_delta(visits), allowMissingColumns=True)
    sinks.write_versioned(spark, rows, changes, batch_id)
    return True


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """The current feature table: the first measures plus those of every batch."""
    start = spark.read.schema(STATE_SCHEMA).parquet(sinks.latest_version_path(spark, f"{folder}/start"))
    paths = sinks.committed_paths(spark, f"{folder}/changes")
    if not paths:
        return as_features(start)
    changes = spark.read.schema(CHANGES_SCHEMA).parquet(*paths)
    added = changes.groupBy("user_id").agg(*[F.sum(name).alias(f"more_{name}") for name in MEASURES])
    total = {m: (F.col(m) + F.coalesce(F.col(f"more_{m}"), F.lit(0))).cast(kind) for m, kind in MEASURES.items()}
    return as_features(start.join(added, "user_id", "left").withColumns(total))
