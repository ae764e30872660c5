"""Join helpers that keep broadcasts behind a measured size."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.session import work_dir

# Most data broadcast to every executor by one join of the helpers below.
BROADCAST_MAX_BYTES = 16 << 20
# Rough cost of a value of fixed width, and of a row besides its values.
VALUE_BYTES, ROW_BYTES = 8, 32


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and cut its lineage.

    A checkpoint survives the loss of the executors that computed it, unlike a
    cache or a local checkpoint.
    """
    work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _value_bytes(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0))
    if isinstance(field.dataType, (T.ArrayType, T.MapType, T.StructType)):
        return F.octet_length(F.to_json(F.struct(c)))
    return F.lit(VALUE_BYTES)


def measured_bytes(df: DataFrame) -> int:
    """About how much memory the rows of ``df`` take, measured over all of them."""
    row = reduce(add, [_value_bytes(field) for field in df.schema.fields], F.lit(ROW_BYTES))
    return df.agg(F.coalesce(F.sum(row.cast("long")), F.lit(0))).first()[0]


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Materialise ``df``, measure it, and mark it for broadcast only when it has at
    most ``max_bytes``; otherwise leave the join to a shuffle."""
    done = materialize(df)
    return F.broadcast(done) if measured_bytes(done) <= max_bytes else done
