"""Per-user measures as they were known at the start of each month.

A fact belongs to the first cutoff after its arrival. Facts are summed per user and
cutoff, which leaves a few rows per user however many facts there are, and the
sums are then added up over the months. No fact is compared with a cutoff it
doesn't open.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_month
from riskloom.functions.numeric import EXACT_SUM_TYPE, decimal_to_double, exact_sum

MONEY = ("total_spent", "total_hospital_cost")
COUNTS = ("txn_count", "fraud_flags", "visit_count")


def _next_month(moment: F.Column) -> F.Column:
    """The first cutoff that is later than ``moment``."""
    return F.add_months(utc_month(moment), 1)


def monthly_measures(
    users: DataFrame, transactions: DataFrame, visits: DataFrame, first: dt.date, last: dt.date, key: str = "user_id"
) -> DataFrame:
    """One row per user and month from ``first`` to ``last`` (first days of months).

    total_spent, txn_count and fraud_flags count the transactions that arrived
    before the ``cutoff``; total_hospital_cost and visit_count the visits admitted
    before it. flagged_in_month tells whether a transaction made in the month has a
    fraud flag, whenever it arrived. Facts without a user, or of unknown users, drop
    out; so do those without an arrival time. Measures without facts are 0.
    """
    opening = F.greatest(F.col("cutoff"), F.lit(first))
    spent = (
        transactions.groupBy(key, _next_month(F.col("ingested_at")).alias("cutoff"))
        .agg(
            exact_sum(F.col("amount")).alias("total_spent"),
            F.count("transaction_id").alias("txn_count"),
            F.sum(F.col("is_fraud").cast("long")).alias("fraud_flags"),
        )
        .withColumn("cutoff", opening)
    )
    treated = (
        visits.groupBy(key, _next_month(F.col("admitted_at")).alias("cutoff"))
        .agg(exact_sum(F.col("hospital_cost")).alias("total_hospital_cost"), F.count(F.lit(1)).alias("visit_count"))
        .withColumn("cutoff", opening)
    )
    flagged = (
        transactions.where(F.col("is_fraud") == 1)
        .select(key, utc_month(F.col("txn_at")).alias("cutoff"), F.lit(True).alias("flagged_in_month"))
        .distinct()
        .where(F.col("cutoff") >= F.lit(first))
    )
    months = F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month"))
    wanted = users.select(key, F.explode(months).alias("cutoff"), F.lit(True).alias("_wanted"))
    parts = [part.where(F.col(key).isNotNull() & (F.col("cutoff") <= F.lit(last))) for part in (spent, treated, flagged)]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [wanted, *parts])

    sums = [F.sum(c).cast(EXACT_SUM_TYPE).alias(c) for c in MONEY] + [F.sum(c).alias(c) for c in COUNTS]
    flags = [F.max(c).alias(c) for c in ("flagged_in_month", "_wanted")]
    monthly = every.groupBy(key, "cutoff").agg(*sums, *flags)
    so_far = Window.partitionBy(key).orderBy("cutoff").rowsBetween(Window.unboundedPreceding, 0)

    def known(name: str) -> F.Column:
        total = F.sum(name).over(so_far)
        total = decimal_to_double(total) if name in MONEY else total
        return F.coalesce(total, F.lit(0)).alias(name)

    columns = [known(c) for c in ("total_spent", "txn_count", "fraud_flags", "total_hospital_cost", "visit_count")]
    return (
        monthly.select(key, "cutoff", *columns, F.coalesce("flagged_in_month", F.lit(False)).alias("flagged_in_month"), "_wanted")
        .where("_wanted")
        .drop("_wanted")
    )
