"""Stream sources, the run loop and per-batch sinks shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom import schemas
from riskloom.sources import sinks

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def use_disk_state(spark: SparkSession) -> None:
    """Keep large per-key state in RocksDB on local disk instead of the JVM heap,
    unless the session already chose a state store."""
    current = spark.conf.get(STATE_STORE_KEY, MEMORY_STATE_STORE)
    if current == MEMORY_STATE_STORE:
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)


def table_stream(spark: SparkSession, landing_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``landing_dir``, read with the declared schema.

    These are files named ``<name>*.parquet``, and all files in folders of such a name.
    """
    reader = spark.readStream.schema(schemas.TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{landing_dir.rstrip('/')}/{name}*.parquet")


def run_until_caught_up(writer, checkpoint: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch's rows once.

    A replayed batch whose output is already committed is skipped; an attempt
    that stopped before committing left only its own uncommitted files, which
    the new attempt replaces.
    """
    path = f"{folder}/batch_id={batch_id:012d}"
    if sinks.path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        return
    df.write.mode("overwrite").parquet(path)


def read_batches(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every batch written by :func:`write_batch`, with its batch_id; empty when none."""
    if not sinks.path_exists(spark, folder):
        return spark.createDataFrame([], T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())]))
    return spark.read.parquet(folder)


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row of each key across batches (merge on read of an upsert log)."""
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    best = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
