"""Validation of raw card transactions: pass clean rows on, set failing rows aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Validation rules in the order they are checked; a row gets the first that fails.
TRANSACTION_RULES = ("missing_transaction_id", "missing_user", "unknown_user", "missing_amount", "missing_flag")


def unknown_keys(facts: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Distinct non-null keys of ``facts`` that name no user.

    Keys are made distinct before the join, so the anti-join sees one row per
    key, and its output is usually small enough to broadcast.
    """
    ids = facts.where(F.col(key).isNotNull()).select(key).distinct()
    return ids.join(users.select(key), key, "left_anti")


def with_transaction_reason(transactions: DataFrame, unknown: DataFrame, key: str = "user_id") -> DataFrame:
    """Add ``reason``: the first failing rule, or null for a clean row.

    ``unknown`` holds the keys that name no user (see :func:`unknown_keys`).
    """
    flagged = transactions.join(unknown.select(key, F.lit(True).alias("_unknown")), key, "left")
    reason = (
        F.when(F.col("transaction_id").isNull(), F.lit("missing_transaction_id"))
        .when(F.col(key).isNull(), F.lit("missing_user"))
        .when(F.col("_unknown"), F.lit("unknown_user"))
        .when(F.col("amount").isNull() | F.isnan(F.col("amount")), F.lit("missing_amount"))
        .when(F.col("is_fraud").isNull(), F.lit("missing_flag"))
    )
    return flagged.select(*transactions.columns, reason.alias("reason"))


def split_quarantine(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows carrying ``reason`` into (clean rows, quarantined rows with reason)."""
    clean = checked.where(F.col("reason").isNull()).drop("reason")
    quarantined = checked.where(F.col("reason").isNotNull())
    return clean, quarantined


def recover_owners(transactions: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """All transactions, with ``stated_user_id``, ``outcome`` and the payer filled in where the card names one.

    Where a transaction's user is missing or unknown, ``outcome`` is ``no_card``,
    ``unseen_card`` (no known user paid with it), ``shared_card`` (several did) or
    ``recovered``; elsewhere it is null and the user stays.
    """
    known = users.select(key).distinct().withColumn("_known", F.lit(True))
    flagged = transactions.join(known, key, "left")
    payers = flagged.where("_known and card_number is not null").groupBy("card_number")
    payers = payers.agg(F.min(key).alias("_payer"), F.max(key).alias("_other"))
    outcome = (
        F.when(F.col("_known"), F.lit(None))
        .when(F.col("card_number").isNull(), "no_card")
        .when(F.col("_payer").isNull(), "unseen_card")
        .when(F.col("_payer") != F.col("_other"), "shared_card")
        .otherwise("recovered")
    )
    judged = flagged.join(payers, "card_number", "left").withColumn("outcome", outcome).withColumn("stated_user_id", F.col(key))
    owner = F.when(F.col("outcome") == "recovered", F.col("_payer")).otherwise(F.col(key))
    return judged.withColumn(key, owner).select(*transactions.columns, "stated_user_id", "outcome")
