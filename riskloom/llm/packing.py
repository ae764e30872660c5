"""Best-fit packing of token pieces into sequences by minimum bin slack.

A bin is filled with the fullest combination that the available lengths allow,
found by a subset-sum dynamic program over bitsets. That combination is then
removed and the next bin is filled. Only the number of pieces of each length
matters for this, so the search runs on a table of at most ``capacity`` rows
and repeats a combination for as long as its lengths last: its cost does not
grow with the corpus. The pieces themselves are numbered within their length
and take the places of that number, all in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.batches import extended, map_texts
from riskloom.llm.vocabularies import encoder
from riskloom.operators.joins import materialize

CAPACITY = 2048
END_OF_DOCUMENT = 0
# Pieces numbered in one task; lengths with more pieces are dealt over several groups.
GROUP_ROWS = 50_000


def cut_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Encode every text, close it with id 0, and cut what exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length`` and ``ids`` (little-endian unsigned 32-bit). All pieces of a
    cut document but the first are full. Null and empty texts give the closing
    id alone. Repeated rows are cut like any other.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        coder = encoder(vocabulary)
        rows, pieces, starts, lengths, parts = [], [], [], [], []
        for row, text in enumerate(part.column("text").to_pylist()):
            ids = np.array(coder.encode_ordinary(text) + [END_OF_DOCUMENT], "<u4")
            first = len(ids) % capacity or capacity
            cuts = [0, *range(first, len(ids) + 1, capacity)]
            for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                rows.append(row)
                pieces.append(piece)
                starts.append(start)
                lengths.append(stop - start)
                parts.append(ids[start:stop].tobytes())
        return pa.RecordBatch.from_arrays(
            [
                part.column("doc_id").take(pa.array(rows, pa.int32())),
                pa.array(pieces, pa.int32()),
                pa.array(starts, pa.int64()),
                pa.array(lengths, pa.int64()),
                pa.array(parts, pa.binary()),
            ],
            ["doc_id", "piece", "start", "length", "ids"],
        )

    return map_texts(docs, work, "doc_id {key}, piece int, start bigint, length bigint, ids binary")


def fullest_combination(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """Copies of each length that fill a bin best; the longest length is always used.

    Bit ``s`` of a bitset says that some combination sums to ``s``. Copies are
    added in doubling lots, so a length costs a few shifts however many there are.
    """
    longest = max(counts)
    room = capacity - longest
    mask = (1 << (room + 1)) - 1
    reached, lots = 1, []
    for length in sorted(counts, reverse=True):
        left = min(counts[length] - (length == longest), room // length)
        lot = 1
        while left > 0 and not reached >> room & 1:
            copies = min(lot, left)
            lots.append((length, copies, reached))
            reached |= reached << length * copies & mask
            left -= copies
            lot *= 2
        if reached >> room & 1:
            break
    total = reached.bit_length() - 1
    chosen = {longest: 1}
    for length, copies, before in reversed(lots):
        if not before >> total & 1:
            total -= length * copies
            chosen[length] = chosen.get(length, 0) + copies
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, dict[int, int]]]:
    """(repeats, combination) lots that use up all pieces."""
    left, plan = dict(counts), []
    while left:
        chosen = fullest_combination(left, capacity)
        repeats = min(left[length] // copies for length, copies in chosen.items())
        plan.append((repeats, chosen))
        for length, copies in chosen.items():
            left[length] -= repeats * copies
            if not left[length]:
                del left[length]
    return plan


def _places(plan: list[tuple[int, dict[int, int]]]) -> dict[int, np.ndarray]:
    """For each length, rows (first number, repeats, first sequence, offset) in order of number."""
    places: dict[int, list[tuple[int, int, int, int]]] = {}
    used: dict[int, int] = {}
    sequence = 0
    for repeats, chosen in plan:
        offset = 0
        for length, copies in chosen.items():
            places.setdefault(length, []).append((used.get(length, 0), repeats, sequence, offset))
            used[length] = used.get(length, 0) + repeats * copies
            offset += length * copies
        sequence += repeats
    return {length: np.array(rows, np.int64) for length, rows in places.items()}


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a ``sequence_id`` and an ``offset`` there, without gaps.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); all its
    columns are kept, but for earlier ones named like the two results. It should
    be cheap to read twice, so leave out the ids themselves.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"))
    counts = {row["length"]: row["n"] for row in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if counts and not 1 <= min(counts) <= max(counts) <= capacity:
        raise ValueError(f"piece lengths must lie between 1 and {capacity}")
    places = _places(plan_sequences(counts, capacity))

    salts = max(1, -(-max(counts.values(), default=0) // GROUP_ROWS))
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row")
    salted = pieces.select(
        row,
        F.col("length").alias("size"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(salts)).alias("salt"),
        F.col("doc_id").alias("a"),
        F.col("piece").alias("b"),
    )
    before = Window.partitionBy("size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        salted.groupBy("size", "salt")
        .agg(F.count("*").alias("n"))
        .select("size", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    )
    rank = F.row_number().over(Window.partitionBy("size", "salt").orderBy("a", "b"))
    numbered = salted.withColumn("rank", rank).join(firsts, ["size", "salt"]).select(
        "row.*", (F.col("first") + F.col("rank") - 1).alias("offset")
    )

    def place(batches):
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            numbers = batch.column("offset").to_numpy()
            sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
            order = np.argsort(lengths, kind="stable")
            found, starts = np.unique(lengths[order], return_index=True)
            for length, rows in zip(found.tolist(), np.split(order, starts[1:])):
                table = places[length]
                at = table[np.searchsorted(table[:, 0], numbers[rows], "right") - 1]
                copy, repeat = np.divmod(numbers[rows] - at[:, 0], at[:, 1])
                sequence[rows] = at[:, 2] + repeat
                offset[rows] = at[:, 3] + copy * length
            kept = batch.drop_columns(["offset"])
            yield kept.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return numbered.mapInArrow(place, extended(pieces.schema, sequence_id=T.LongType(), offset=T.LongType()))
