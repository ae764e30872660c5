"""Run numpy or library code over documents in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text bytes handled at once inside a task; a longer single text is a batch of its own.
SLICE_BYTES = 2 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut incoming batches so that each slice holds about ``SLICE_BYTES`` of text."""
    for batch in batches:
        sizes = pa.compute.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > SLICE_BYTES:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += int(size)
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Apply ``work`` to slices of (``doc_id``, ``text``), a null text being empty.

    ``schema`` names the columns that ``work`` returns; write the key's type as ``{key}``.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield work(part)

    rows = docs.select(F.col(key).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return rows.mapInArrow(run, schema.format(key=rows.schema["doc_id"].dataType.simpleString()))


def extended(schema: T.StructType, **types: T.DataType) -> T.StructType:
    """``schema`` with further columns; Spark's own ``add`` would change it in place."""
    return T.StructType([*schema.fields, *(T.StructField(name, kind) for name, kind in types.items())])
