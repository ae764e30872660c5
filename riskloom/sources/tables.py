"""Read the raw tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom import schemas
from riskloom.sources.sinks import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` below ``data_dir`` with its declared schema.

    Tables without a declared schema fall back to the schema stored in the
    Parquet footer.
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_all_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` with every column that its files hold, declared or not, in their order.

    Declared columns keep their declared types.
    """
    path = table_path(data_dir, name)
    declared = {field.name: field for field in schemas.TABLES[name].fields}
    stored = spark.read.parquet(path).schema
    return spark.read.schema(T.StructType([declared.get(field.name, field) for field in stored.fields])).parquet(path)


def users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_profiles")


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "hospital_visits")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_lines")


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier model results; a missing table counts as empty, an unreadable one raises."""
    if not path_exists(spark, table_path(data_dir, "leaderboard_history")):
        return spark.createDataFrame([], schemas.TABLES["leaderboard_history"])
    return read_table(spark, data_dir, "leaderboard_history")
