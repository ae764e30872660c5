"""Result sinks: Parquet and CSV writers and a versioned table store.

The versioned store never exposes a partly written table: each write goes to
a new version folder, and a version counts only once Spark's job commit has
written its ``_SUCCESS`` marker. Readers take the newest committed version.
Older versions are kept; removing them is left to the owner of the store.
Plain writes refuse to replace an existing path, so no job deletes data it
did not write in the same run. A job that is run again into the same output
folder writes its files into the next version folder there.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.session import run_dir

VERSION_PATTERN = re.compile(r"^v(\d{8})(?:-([A-Za-z0-9_.=-]+))?$")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write Parquet; by default an existing path is an error, never deleted."""
    df.write.mode(mode).parquet(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = True, quote_all: bool = False) -> str:
    """Write CSV with a header; text is quoted where needed, or always with ``quote_all``, and quotes are doubled.

    ``single_file`` coalesces to one partition and is meant for small reports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode(mode).option("header", True).option("escape", '"').option("quoteAll", quote_all).csv(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _listed_versions(spark: SparkSession, table_path: str, marker: str = "_SUCCESS") -> list[tuple[int, str | None, bool]]:
    """(number, tag, committed) of every version folder; a version is committed
    once ``marker`` (a path inside its folder) exists."""
    fs, root = _fs(spark, table_path)
    if not fs.exists(root):
        return []
    jvm = spark.sparkContext._jvm
    found = []
    for status in fs.listStatus(root):
        match = VERSION_PATTERN.match(status.getPath().getName())
        if match:
            done = bool(fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)))
            found.append((int(match.group(1)), match.group(2), done))
    return sorted(found)


def committed_versions(spark: SparkSession, table_path: str, marker: str = "_SUCCESS") -> list[int]:
    """Version numbers of the store at ``table_path`` whose write completed."""
    return [n for n, _, done in _listed_versions(spark, table_path, marker) if done]


def committed_tags(spark: SparkSession, table_path: str, marker: str = "_SUCCESS") -> set[str]:
    """Tags of the committed versions: what each committed write applied."""
    return {tag for _, tag, done in _listed_versions(spark, table_path, marker) if done and tag}


def committed_paths(spark: SparkSession, table_path: str) -> list[str]:
    """Folders of all committed versions, oldest first."""
    return [f"{table_path}/v{n:08d}" + (f"-{tag}" if tag else "") for n, tag, done in _listed_versions(spark, table_path) if done]


def next_version_path(spark: SparkSession, table_path: str, tag: str | None = None) -> str:
    """Folder for the next version of the store (not yet committed)."""
    taken = [n for n, _, _ in _listed_versions(spark, table_path)]
    number = max(taken + [0]) + 1
    return f"{table_path}/v{number:08d}" + (f"-{tag}" if tag else "")


def job_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """Where one run of ``job`` writes: the next version folder of ``output_dir``, or a new work folder."""
    return next_version_path(spark, output_dir) if output_dir else run_dir(spark, job)


def latest_version_path(spark: SparkSession, table_path: str, marker: str = "_SUCCESS") -> str | None:
    """Folder of the newest committed version, or None."""
    done = [(n, tag) for n, tag, ok in _listed_versions(spark, table_path, marker) if ok]
    if not done:
        return None
    n, tag = done[-1]
    return f"{table_path}/v{n:08d}" + (f"-{tag}" if tag else "")


def _version_path(spark: SparkSession, table_path: str, number: int) -> str:
    for n, tag, done in _listed_versions(spark, table_path):
        if n == number and done:
            return f"{table_path}/v{n:08d}" + (f"-{tag}" if tag else "")
    raise FileNotFoundError(f"no committed version {number} in {table_path}")


def read_versioned(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """Newest committed version of the store; an empty table when there is none.

    A version that exists but cannot be read raises, so a damaged store is never
    mistaken for an empty one.
    """
    versions = committed_versions(spark, table_path)
    if not versions:
        if schema is None:
            raise FileNotFoundError(f"no committed version in {table_path}")
        return spark.createDataFrame([], schema)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(_version_path(spark, table_path, versions[-1]))


def write_versioned(spark: SparkSession, df: DataFrame, table_path: str, tag: str | None = None) -> str:
    """Write ``df`` as the next version of the store and return its path.

    ``tag`` names what the version applied (say, a batch id); committing the
    version and recording the tag are one step. Assumes one writer per store.
    """
    path = next_version_path(spark, table_path, tag)
    # Versions pile up, and zstd halves digests, which Parquet's usual compression leaves as long as they are.
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


def write_versioned_csv(spark: SparkSession, df: DataFrame, table_path: str) -> str:
    """Write a small report as CSV with a header, as the next version of the store."""
    return write_csv(df, next_version_path(spark, table_path))


def write_tables(rows: DataFrame, name: str, out: str, names: Iterable[str]) -> None:
    """Write one Parquet table per value of column ``name`` into ``out``, all in one pass over the rows.

    Every one of ``names`` gets a table, an empty one if it has no rows. Tables
    appear one by one, each of them complete.
    """
    spark = rows.sparkSession
    staging = f"{out}/.staging-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy(name).parquet(f"{staging}/tables")
    rows.drop(name).limit(0).write.parquet(f"{staging}/empty")
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, staged = _fs(spark, f"{staging}/tables")
    unescape = jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.unescapePathName
    written = {}
    for status in fs.listStatus(staged):
        folder = status.getPath().getName()
        if folder.startswith(f"{name}="):
            written[unescape(folder.removeprefix(f"{name}="))] = status.getPath()
    for table in sorted({*names, *written}):
        target = jvm.org.apache.hadoop.fs.Path(out, table)
        if table in written:
            fs.rename(written[table], target)
        else:
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, _fs(spark, f"{staging}/empty")[1], fs, target, False, conf)
    fs.delete(_fs(spark, staging)[1], True)  # made above
