"""Ingestion of landed CSV exports: discover, parse, quarantine, mask, write.

landing lines ─> export files ─> records ─> typed rows ──> masked ──> secured_<name>.parquet
                                        └─> rejects (wrong field count) ─> quarantine
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.hashing import SENSITIVE_KEYWORDS, matching_keyword, sha256_hex
from riskloom.operators import masking
from riskloom.operators.joins import materialize
from riskloom.sources import landing, sinks, tables

log = logging.getLogger(__name__)


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export files in the order ingestion takes them, the first one marked."""
    return landing.discover_files(tables.landing_lines(spark, data_dir))


def csv_scan(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every landed export parsed into typed user rows with the declared export schema;
    records with the wrong field count are written to ``quarantine``."""
    rows, rejects = landing.read_exports(tables.landing_lines(spark, data_dir))
    sinks.write_parquet(rejects, f"{sinks.job_folder(spark, 'csv_scan', output_dir)}/quarantine")
    return rows


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records whose field count differs from their file's header."""
    _, rejects = landing.read_exports(tables.landing_lines(spark, data_dir))
    return rejects


def secured_name(file_name: str) -> str:
    """``secured_<name>.parquet`` for an export named ``<name>.csv``."""
    stem = file_name[: -len(landing.CSV_SUFFIX)] if file_name.endswith(landing.CSV_SUFFIX) else file_name
    return f"secured_{stem}.parquet"


def _secured_name(file_name: F.Column) -> F.Column:
    """:func:`secured_name` of a column of names ending in ``.csv``."""
    return F.concat(F.lit("secured_"), F.regexp_replace(file_name, r"\.csv$", ""), F.lit(".parquet"))


def mask_export(rows: DataFrame) -> DataFrame:
    """Mask the export columns that the keyword rule flags (file_name and
    line_no are bookkeeping and stay as they are)."""
    payload = [c for c in rows.columns if c not in ("file_name", "line_no")]
    flagged = masking.flagged_columns(rows.select(*payload))
    masking.report_flags("export", flagged)
    return masking.mask_columns(rows, flagged)


def _ingest(spark: SparkSession, lines: DataFrame, out: str, first_only: bool) -> DataFrame:
    files = materialize(landing.discover_files(lines))
    landing.require_files(files)
    if first_only:
        files = files.where("is_first")
    chosen = lines.join(files.select("file_name"), "file_name", "left_semi")
    rows, rejects = landing.read_exports(chosen)
    sinks.write_parquet(rejects, f"{out}/quarantine")
    masked = materialize(mask_export(rows))
    # The file list is metadata, one row per file.
    names = [secured_name(row["file_name"]) for row in files.select("file_name").toLocalIterator()]
    payload = masked.drop("file_name", "line_no")
    sinks.write_tables(masked.select(*payload.columns, _secured_name(F.col("file_name")).alias("_secured")), "_secured", out, names)
    return masked


def secure_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mask the first export file by name and write it as ``secured_<name>.parquet``
    in the newest version folder of ``output_dir``; fails when no .csv file landed."""
    out = sinks.job_folder(spark, "secure_ingest", output_dir)
    masked = _ingest(spark, tables.landing_lines(spark, data_dir), out, first_only=True)
    return masked.drop("file_name", "line_no")


def secure_ingest_files(spark: SparkSession, landing_folder: str, output_dir: str | None = None, first_only: bool = False) -> DataFrame:
    """Mask and write the CSV export files found in a landing folder (all of
    them, or only the first by name), one secured table per file."""
    out = sinks.job_folder(spark, "secure_ingest_files", output_dir)
    masked = _ingest(spark, landing.lines_from_files(spark, landing_folder), out, first_only=first_only)
    return masked.drop("file_name", "line_no") if first_only else masked


def secure_ingest_all(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mask every export file and write each as its own secured table, in name order."""
    out = sinks.job_folder(spark, "secure_ingest_all", output_dir)
    return _ingest(spark, tables.landing_lines(spark, data_dir), out, first_only=False)


def secure_drifted_exports(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mask and merge partner exports whose headers differ in order, case and columns.

    Columns are matched by name. Those that the keyword rule flags are masked, also
    among the ``extras`` that no schema declares. Each file gets its own secured table
    with its own columns; records with the wrong field count go to ``quarantine``.
    """
    out = sinks.job_folder(spark, "secure_drifted_exports", output_dir)
    headers, rows, rejects = landing.read_drifted_exports(tables.read_table(spark, data_dir, "drifted_exports"))
    sinks.write_parquet(rejects, f"{out}/quarantine")
    flagged = F.lit("|".join(SENSITIVE_KEYWORDS))

    def masked_extra(extra: F.Column) -> F.Column:
        value = F.when(F.rlike(extra["column_name"], flagged), sha256_hex(extra["value"])).otherwise(extra["value"])
        return F.struct(extra["column_name"].alias("column_name"), value.alias("value"))

    payload = [c for c in rows.columns if c not in ("file_name", "line_no", "extras")]
    masked = masking.mask_columns(rows, masking.flagged_columns(rows.select(*payload)))
    masked = materialize(masked.withColumn("extras", F.transform("extras", masked_extra)))

    # The headers are metadata, one row per file. Files with the same columns are written together.
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in headers.orderBy("file_name").toLocalIterator():
        masking.report_flags(file["file_name"], [c for c in file["columns"] if matching_keyword(c)])
        layouts.setdefault(tuple(sorted(file["columns"])), []).append(file["file_name"])
    for columns, files in layouts.items():
        own = [F.col(c) for c in payload if c in columns]
        own += [landing.value_of("extras", c).alias(c) for c in columns if c not in payload]
        of_layout = masked.join(F.broadcast(spark.createDataFrame([(f,) for f in files], "file_name string")), "file_name")
        secured = _secured_name(F.col("file_name"))
        named = of_layout.select(*own, secured.alias("_secured"))
        sinks.write_tables(named, "_secured", out, [secured_name(f) for f in files])
    return masked
