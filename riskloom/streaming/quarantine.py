"""Validate transactions as they arrive: clean rows and quarantined rows are
appended to two tables, one folder per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import quality
from riskloom.sources import tables
from riskloom.streaming.common import run_until_caught_up, table_stream, write_batch


def quarantine_stream(spark: SparkSession, landing_dir: str, profiles_dir: str, out: str) -> DataFrame:
    """Run the validation stream to completion and return all quarantined rows."""
    users = tables.users(spark, profiles_dir)

    def validate(batch: DataFrame, batch_id: int) -> None:
        checked = quality.with_transaction_reason(batch, quality.unknown_keys(batch, users))
        checked = checked.persist()
        clean, quarantined = quality.split_quarantine(checked)
        write_batch(clean, f"{out}/clean", batch_id)
        write_batch(quarantined, f"{out}/quarantine", batch_id)
        checked.unpersist()

    stream = table_stream(spark, landing_dir, "card_transactions")
    run_until_caught_up(stream.writeStream.foreachBatch(validate), f"{out}/_checkpoints/quarantine")
    return spark.read.parquet(f"{out}/quarantine").drop("batch_id")
