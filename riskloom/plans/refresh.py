"""Keep the feature table current by merging new facts instead of rebuilding it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.incremental import initial_state, merge_batch, start_table, stored_features
from riskloom.session import run_dir
from riskloom.sources import tables

# Transactions that arrived from this instant on form the new batch.
CUTOFF = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def incremental_feature_refresh(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the table from transactions that arrived before the cutoff, then
    merge the later ones as one batch. The merge is then repeated to show it is
    a no-op; the result equals a full rebuild."""
    out = output_dir or run_dir(spark, "incremental_feature_refresh")
    users = tables.users(spark, data_dir)
    transactions = tables.transactions(spark, data_dir)
    visits = tables.visits(spark, data_dir)
    arrived_before = F.col("ingested_at") < F.lit(CUTOFF)
    table = f"{out}/feature_table"
    start_table(spark, table, initial_state(users, transactions.where(arrived_before), visits))
    batch_id = "transactions-from-" + CUTOFF.strftime("%Y%m%dT%H%M%S")
    late = transactions.where(~arrived_before)
    merge_batch(spark, table, batch_id, transactions=late)
    merge_batch(spark, table, batch_id, transactions=late)
    return stored_features(spark, table)
