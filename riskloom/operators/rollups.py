"""Per-user roll-ups of card transactions and hospital visits, and fact de-duplication.

Roll-ups aggregate before any join. Spark's partial aggregation combines rows
map-side, so even an account holding a large share of all transactions sends
one partial row per task through the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import decimal_to_double, exact_sum, nan_to_null, zero_if_null

TRANSACTION_MEASURES = ("total_spent", "txn_count", "fraud_flags")
VISIT_MEASURES = ("total_hospital_cost", "visit_count")


def transaction_measures(transactions: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key: exact sum of amounts (null when no amount), count of non-null
    transaction ids and sum of fraud flags (null when no flag). Null keys are dropped."""
    return (
        transactions.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            exact_sum(F.col("amount")).alias("_spent"),
            F.count("transaction_id").alias("txn_count"),
            F.sum(F.col("is_fraud").cast("long")).alias("fraud_flags"),
        )
        .select(key, decimal_to_double(F.col("_spent")).alias("total_spent"), "txn_count", "fraud_flags")
    )


def visit_measures(visits: DataFrame, key: str = "user_id") -> DataFrame:
    """Per key: exact sum of hospital costs (null when no cost) and count of visit rows."""
    return (
        visits.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(exact_sum(F.col("hospital_cost")).alias("_cost"), F.count(F.lit(1)).alias("visit_count"))
        .select(key, decimal_to_double(F.col("_cost")).alias("total_hospital_cost"), "visit_count")
    )


def transaction_rollup(transactions: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per non-null key: total_spent, txn_count and fraud_flags, 0 when empty.

    Every delivered row counts, repeats and corrected versions included.
    """
    m = transaction_measures(transactions, key)
    return m.select(
        key,
        zero_if_null(F.col("total_spent")).cast("double").alias("total_spent"),
        F.col("txn_count"),
        zero_if_null(F.col("fraud_flags")).cast("long").alias("fraud_flags"),
    )


def visit_rollup(visits: DataFrame, key: str = "user_id") -> DataFrame:
    """One row per non-null key: total_hospital_cost (0 when empty) and visit_count."""
    m = visit_measures(visits, key)
    return m.select(
        key,
        zero_if_null(F.col("total_hospital_cost")).cast("double").alias("total_hospital_cost"),
        F.col("visit_count"),
    )


def latest_transactions(transactions: DataFrame) -> DataFrame:
    """Resolve re-deliveries and corrections to the latest version of each transaction.

    Per non-null transaction_id the row with the greatest ingested_at wins; on a
    tie the greater amount (null and NaN lowest), then the remaining columns, so
    the choice is deterministic and the operator is idempotent.
    """
    columns = transactions.columns
    others = [c for c in columns if c not in ("transaction_id", "ingested_at", "amount")]
    order_key = F.struct(
        F.col("ingested_at").alias("_k1"),
        nan_to_null(F.col("amount")).alias("_k2"),
        F.isnan(F.col("amount")).alias("_k3"),
        *[F.col(c).alias(f"_o{i}") for i, c in enumerate(others)],
        F.col("amount").alias("_row_amount"),
    )
    best = (
        transactions.where(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(order_key).alias("_best"))
    )
    select = []
    for c in columns:
        if c == "transaction_id":
            select.append(F.col(c))
        elif c == "ingested_at":
            select.append(F.col("_best._k1").alias(c))
        elif c == "amount":
            select.append(F.col("_best._row_amount").alias(c))
        else:
            select.append(F.col(f"_best._o{others.index(c)}").alias(c))
    return best.select(*select)


def distinct_visits(visits: DataFrame) -> DataFrame:
    """One copy of each visit; rows that share a visit_id are copies of each other."""
    return visits.dropDuplicates(["visit_id"])
