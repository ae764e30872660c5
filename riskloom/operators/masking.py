"""Column-level pseudonymisation driven by a keyword rule on column names."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.functions.hashing import SENSITIVE_KEYWORDS, matching_keyword, sha256_hex

log = logging.getLogger(__name__)

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("is_sensitive", T.BooleanType()),
        T.StructField("keyword", T.StringType()),
    ]
)


def flagged_columns(df: DataFrame, keywords=SENSITIVE_KEYWORDS, include=(), exclude=()) -> list[str]:
    """Top-level columns that the keyword rule marks as sensitive, in table order.

    ``include`` forces columns in, ``exclude`` keeps columns out.
    """
    names = []
    for name in df.columns:
        if name in exclude:
            continue
        if name in include or matching_keyword(name, keywords) is not None:
            names.append(name)
    return names


def report_flags(table_name: str, flagged: list[str]) -> None:
    if flagged:
        for name in flagged:
            log.info("masking sensitive column %s.%s", table_name, name)
    else:
        log.info("no sensitive column found in %s", table_name)


def sensitive_columns(spark: SparkSession, tables: dict[str, DataFrame], keywords=SENSITIVE_KEYWORDS) -> DataFrame:
    """Audit rows (table_name, column_name, ordinal, is_sensitive, keyword) for
    every top-level column. Only names are examined, never values."""
    rows = []
    for table_name, df in tables.items():
        report_flags(table_name, flagged_columns(df, keywords))
        for ordinal, name in enumerate(df.columns, start=1):
            keyword = matching_keyword(name, keywords)
            rows.append((table_name, name, ordinal, keyword is not None, keyword))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def mask_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace each named column by the SHA-256 hex digest of its text; keep
    names, order and every other column. One projection, no shuffle."""
    types = {f.name: f.dataType for f in df.schema.fields}
    wanted = set(columns)
    return df.select(
        *[sha256_hex(F.col(c), types[c]).alias(c) if c in wanted else F.col(c) for c in df.columns]
    )


def mask_sensitive(df: DataFrame, table_name: str = "table", keywords=SENSITIVE_KEYWORDS, include=(), exclude=()) -> DataFrame:
    """Mask every column that the keyword rule flags, reporting what was flagged."""
    flagged = flagged_columns(df, keywords, include, exclude)
    report_flags(table_name, flagged)
    return mask_columns(df, flagged)
