"""Remove users from stored tables by key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def without_keys(rows: DataFrame, keys: DataFrame, key: str = "user_id") -> DataFrame:
    """Rows whose key isn't among ``keys``; rows without a key stay."""
    return rows.join(keys.select(key), key, "left_anti").select(*rows.columns)


def without_records(lines: DataFrame, records: DataFrame) -> DataFrame:
    """Landed lines without those of ``records`` (file_name, line_no, last_line); other lines keep their numbers."""
    gone = records.select("file_name", F.explode(F.sequence("line_no", "last_line")).alias("line_no"))
    return lines.join(gone, ["file_name", "line_no"], "left_anti").select(*lines.columns)


def rows_per_key(rows: DataFrame, keys: DataFrame, name: str, key: str = "user_id") -> DataFrame:
    """(key, ``name``): how many rows each of ``keys`` has. Keys without rows are left out."""
    return rows.join(keys.select(key), key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias(name))
