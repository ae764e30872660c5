"""How far readable columns still single people out."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def singled_out(rows: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """(column_names, users_with_values, singled_out) for each column and each pair of columns.

    A row takes part where all named columns have a value; it is singled out if no
    other row has the same values. Null and NaN are no values. Counts of equal values
    are combined before they are shuffled, so common values cost no more than rare ones.
    """
    names = list(columns)
    texts = rows.select(*[c.alias(name) for name, c in columns.items()])
    types = dict(texts.dtypes)
    # Adding zero makes both zeros of a double equal.
    values = {n: F.when(~F.isnan(n), F.col(n) + F.lit(0.0)).cast("string") if types[n] == "double" else F.col(n).cast("string") for n in names}
    groups = [(n,) for n in names] + list(combinations(names, 2))
    held = F.array(*[F.struct(F.lit("+".join(g)).alias("column_names"), F.array(*[values[n] for n in g]).alias("value")) for g in groups])
    counted = (
        texts.select(F.inline(held))
        .where(~F.exists("value", lambda v: v.isNull()))
        .groupBy("column_names", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("column_names")
        .agg(F.sum("n").alias("users_with_values"), F.count_if(F.col("n") == 1).alias("singled_out"))
    )
    every = rows.sparkSession.createDataFrame([("+".join(g),) for g in groups], "column_names string")
    zero = F.lit(0).cast("long")
    return every.join(counted, "column_names", "left").select(
        "column_names", *[F.coalesce(c, zero).alias(c) for c in ("users_with_values", "singled_out")]
    )
