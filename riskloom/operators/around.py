"""What users spent shortly before and after an event.

Transactions and the borders of all time windows are put in one order per user,
with running totals. A window's total is the difference of the totals at its
borders, so no transaction is joined to an event, however many windows hold it.
Totals run within months and are carried over between them, which splits busy users.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.dates import utc_month
from riskloom.functions.numeric import EXACT_SUM_TYPE, decimal_to_double, nan_to_null
from riskloom.operators.rollups import distinct_visits

TOTALS = ("spent", "txns", "flags")


def spending_around_visits(visits: DataFrame, transactions: DataFrame, hours: int = 720) -> DataFrame:
    """Per visit: sums of the user's transactions in the ``hours`` before and after it.

    The time of admission itself belongs to the hours after. Copies of a visit count
    once, every delivered transaction row counts. Visits without a user have zeros.
    """
    visits = distinct_visits(visits).select("visit_id", "user_id", "admitted_at")
    span = F.expr(f"interval {int(hours)} hours")
    borders = {"start": F.col("admitted_at") - span, "middle": F.col("admitted_at"), "end": F.col("admitted_at") + span}
    marks = visits.where(F.col("user_id").isNotNull()).select(
        "visit_id", "user_id", F.explode(F.array(*[F.struct(F.lit(n).alias("border"), at.alias("at")) for n, at in borders.items()])).alias("m")
    )
    marks = marks.select("visit_id", "user_id", "m.border", "m.at")
    facts = transactions.join(marks.select("user_id").distinct(), "user_id", "left_semi").select(
        "user_id",
        F.col("txn_at").alias("at"),
        nan_to_null(F.col("amount")).cast(EXACT_SUM_TYPE).alias("spent"),
        F.col("transaction_id").isNotNull().cast("long").alias("txns"),
        F.col("is_fraud").cast("long").alias("flags"),
    )
    events = facts.unionByName(marks, allowMissingColumns=True).withColumn("month", utc_month(F.col("at")))

    # Borders stand before transactions of the same moment.
    so_far = Window.partitionBy("user_id", "month").orderBy("at", F.col("border").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("user_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    monthly = events.groupBy("user_id", "month").agg(*[F.sum(c).alias(c) for c in TOTALS])
    carried = monthly.select("user_id", "month", *[F.sum(c).over(earlier).alias(f"{c}_carried") for c in TOTALS])
    running = events.select("visit_id", "user_id", "month", "border", *[F.sum(c).over(so_far).alias(c) for c in TOTALS])
    at_borders = running.where(F.col("border").isNotNull()).join(carried, ["user_id", "month"])

    def total(name: str, border: str) -> F.Column:
        value = F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"{name}_carried"), F.lit(0))
        return F.max(F.when(F.col("border") == border, value))

    sums = []
    for name in TOTALS:
        sums.append((total(name, "middle") - total(name, "start")).alias(f"{name}_before"))
        sums.append((total(name, "end") - total(name, "middle")).alias(f"{name}_after"))
    found = visits.join(at_borders.groupBy("visit_id").agg(*sums), "visit_id", "left")
    columns = [f"{name}_{side}" for name in TOTALS for side in ("before", "after")]
    kept = [decimal_to_double(F.col(c)).alias(c) if c.startswith("spent") else F.col(c) for c in columns]
    return found.select("visit_id", "user_id", "admitted_at", *kept).fillna(0, columns)
