"""The per-user feature table, its zero fill, and audits of what feeds it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.rollups import (
    TRANSACTION_MEASURES,
    VISIT_MEASURES,
    transaction_measures,
    visit_measures,
)

MEASURES = TRANSACTION_MEASURES + VISIT_MEASURES


def join_measures(users: DataFrame, *rollups: DataFrame, key: str = "user_id") -> DataFrame:
    """Left-join per-user roll-ups to the users: every user stays, facts of
    unknown users drop out. Roll-ups are unique on the key, so rows never multiply.

    Both sides are hash-partitioned on the key, so the roll-ups reuse the
    partitioning of their aggregation and only the users are shuffled.
    """
    return reduce(lambda left, right: left.join(right, key, "left"), rollups, users)


def _fill_expr(field: T.StructField) -> F.Column | None:
    c = F.col(field.name)
    dt = field.dataType
    if isinstance(dt, (T.DoubleType, T.FloatType)):
        return F.when(c.isNull() | F.isnan(c), F.lit(0).cast(dt)).otherwise(c)
    if isinstance(dt, T.NumericType):
        return F.coalesce(c, F.lit(0).cast(dt))
    if isinstance(dt, T.BooleanType):
        return F.coalesce(c, F.lit(False))
    if isinstance(dt, T.StringType):
        return F.coalesce(c, F.lit("0"))
    return None


def fill_value_text(data_type: T.DataType) -> str | None:
    """Text of the value that :func:`fill_missing` puts into a column of this type."""
    if isinstance(data_type, (T.NumericType, T.StringType)):
        return "0"
    if isinstance(data_type, T.BooleanType):
        return "false"
    return None


def fill_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace missing values with zero: null or NaN numbers become 0, null
    booleans false and null strings "0". Dates, timestamps, structs and lists
    stay null. Only ``columns`` are filled when given."""
    wanted = set(columns) if columns is not None else None
    select = []
    for field in df.schema.fields:
        expr = _fill_expr(field) if wanted is None or field.name in wanted else None
        select.append(expr.alias(field.name) if expr is not None else F.col(field.name))
    return df.select(*select)


def unfilled_features(users: DataFrame, transactions: DataFrame, visits: DataFrame, key: str = "user_id") -> DataFrame:
    """Users joined to their transaction and visit measures, before the zero fill."""
    return join_measures(users, transaction_measures(transactions, key), visit_measures(visits, key), key=key)


def build_feature_table(users: DataFrame, transactions: DataFrame, visits: DataFrame, key: str = "user_id") -> DataFrame:
    """One zero-filled row per user: every user column, then total_spent,
    txn_count, fraud_flags, total_hospital_cost and visit_count."""
    return fill_missing(unfilled_features(users, transactions, visits, key))


def fill_audit(unfilled: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: how many rows the zero fill changes, and the value it puts in.

    One pass over the unfilled table computes every count.
    """
    fields = {f.name: f.dataType for f in unfilled.schema.fields}
    counts = []
    for name in columns:
        c = F.col(name)
        missing = c.isNull()
        if isinstance(fields[name], (T.DoubleType, T.FloatType)):
            missing = missing | F.isnan(c)
        counts.append(F.sum(F.when(missing, 1).otherwise(0)).cast("long").alias(name))
    totals = unfilled.agg(*counts)
    rows = ", ".join(f"'{name}', `{name}`, '{fill_value_text(fields[name])}'" for name in columns)
    return totals.select(
        F.expr(f"stack({len(columns)}, {rows}) as (column_name, filled_rows, fill_value)")
    ).select("column_name", F.coalesce("filled_rows", F.lit(0)).cast("long").alias("filled_rows"), "fill_value")


def orphan_report(users: DataFrame, facts: dict[str, DataFrame], key: str = "user_id") -> DataFrame:
    """Per fact table: all rows, rows with a null key, rows whose key names no
    user, distinct such keys, and the rows that remain.

    Facts are first counted per key, so the join to the users sees one row per
    key and a hot key costs no more than any other.
    """
    known = users.select(key).distinct().withColumn("_known", F.lit(True))
    parts = []
    for name, facts_df in facts.items():
        per_key = facts_df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        flagged = per_key.join(known, key, "left")
        is_null = F.col(key).isNull()
        is_orphan = F.col(key).isNotNull() & F.col("_known").isNull()
        parts.append(
            flagged.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("total_rows"),
                F.coalesce(F.sum(F.when(is_null, F.col("_n"))), F.lit(0)).alias("null_user_rows"),
                F.coalesce(F.sum(F.when(is_orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
                F.count(F.when(is_orphan, F.lit(1))).alias("orphan_users"),
            ).select(F.lit(name).alias("table_name"), "*")
        )
    report = reduce(DataFrame.unionByName, parts)
    return report.select(
        "table_name",
        F.col("total_rows").cast("long"),
        F.col("null_user_rows").cast("long"),
        F.col("orphan_rows").cast("long"),
        F.col("orphan_users").cast("long"),
        (F.col("total_rows") - F.col("null_user_rows") - F.col("orphan_rows")).cast("long").alias("kept_rows"),
    )


def table_shapes(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Row and top-level column counts of each table (a struct or list counts once)."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("row_count").cast("long"), F.col("column_count").cast("int")
    )
