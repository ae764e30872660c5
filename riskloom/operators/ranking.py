"""Distributed global row numbering.

``row_number() over (order by ...)`` without a partition runs in one task.
Here rows are range-partitioned and sorted in parallel; each partition counts
its rows, the (small) table of per-partition counts gives each partition its
offset, and a row's number is its partition offset plus its position inside
the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.operators.joins import materialize


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number", partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in ``order`` (ties broken arbitrarily
    but consistently within one materialised result)."""
    # Without a fixed count, adaptive execution may merge adjacent ranges,
    # which keeps partition ids in order.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    # Freeze partition ids and positions so that a retried task cannot renumber rows.
    ordered = materialize(ordered)
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: small by construction, so the offsets are broadcast.
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + position + 1)
        .drop("_pid", "_mid", "_offset")
    )
