"""Ingest landed CSV exports as they arrive, each file exactly once.

Each micro-batch holds whole files. Files already recorded in the ledger by an
earlier batch are skipped; the batch's secured tables, rows, rejects and
ledger entries are written under its batch id, the ledger last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.plans.ingest import mask_export, secured_name
from riskloom.sources import landing, sinks
from riskloom.streaming.common import run_until_caught_up, table_stream, write_batch


def secure_ingest_stream(spark: SparkSession, landing_dir: str, out: str) -> DataFrame:
    """Run the ingestion stream to completion; return every ingested, masked row."""
    ledger = f"{out}/ledger"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = landing.csv_lines(batch)
        if sinks.path_exists(spark, ledger):
            earlier = spark.read.parquet(ledger).where(F.col("batch_id") < batch_id).select("file_name")
            lines = lines.join(earlier, "file_name", "left_anti")
        lines = lines.persist()
        files = [r["file_name"] for r in lines.select("file_name").distinct().collect()]  # one row per file
        rows, rejects = landing.read_exports(lines)
        masked = mask_export(rows).persist()
        payload = [c for c in masked.columns if c not in ("file_name", "line_no")]
        for name in sorted(files):
            write_batch(masked.where(F.col("file_name") == name).select(*payload), f"{out}/tables/{secured_name(name)}", batch_id)
        write_batch(masked, f"{out}/rows", batch_id)
        write_batch(rejects, f"{out}/quarantine", batch_id)
        write_batch(spark.createDataFrame([(f,) for f in files], "file_name string"), ledger, batch_id)
        masked.unpersist()
        lines.unpersist()

    stream = table_stream(spark, landing_dir, "landing_lines")
    run_until_caught_up(stream.writeStream.foreachBatch(ingest), f"{out}/_checkpoints/ingest")
    return spark.read.parquet(f"{out}/rows").drop("batch_id")
