"""Deal rows over shards of nearly equal size, keeping groups of rows together.

The groups stand in the order of a hash of their key. Their sizes are cut into
contiguous runs, one per shard, so that the largest run is as small as possible:
a binary search finds the smallest capacity for which filling shard after shard
greedily suffices.

The search doesn't need the groups themselves. It works on a summary of cells,
each a range of hashes and the size of all rows in it. A check is made twice,
once as if no cell could be cut and once as if all could be cut anywhere. Where
that leaves a doubt, Spark splits the cells in question into 256 each, until
they hold single groups. The summary stays small however many groups there are,
and a row finds its shard by comparing its hash with the cuts.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.joins import materialize

# Leading bits of the hash that tell the first cells apart, and further bits at each split.
FIRST_BITS = 16
SPLIT_BITS = 8
HASH_BITS = 64
# The summary grows with the square of the number of shards.
MAX_SHARDS = 256


@dataclass(frozen=True, order=True)
class Cell:
    """Rows whose hash starts with the ``bits`` bits of ``prefix``; ``last`` is their greatest hash."""

    first: int
    last: int
    size: int
    prefix: int
    bits: int

    @property
    def single(self) -> bool:
        return self.first == self.last


def _cells(rows: DataFrame, bits: int) -> list[Cell]:
    """One cell for each prefix of ``bits`` bits that occurs."""
    prefix = F.shiftrightunsigned("place", HASH_BITS - bits)
    # Within a prefix all hashes have the same sign, so their order is that of unsigned numbers.
    found = rows.groupBy(prefix.alias("prefix")).agg(F.min("place"), F.max("place"), F.sum("size")).collect()
    return [Cell(low % 2**HASH_BITS, high % 2**HASH_BITS, size, p, bits) for p, low, high, size in found]


class Summary:
    """Cells in order of their hashes, and the sizes before and after each."""

    def __init__(self, cells: list[Cell]):
        self.cells = sorted(cells)
        self.ends = [0, *accumulate(c.size for c in self.cells)]
        self.total = self.ends[-1]

    def known_end(self, position: int) -> int:
        """The last end of a cell that is not after ``position``."""
        return self.ends[bisect_right(self.ends, position) - 1]

    def possible_end(self, position: int) -> int:
        """The last place not after ``position`` where a group may end."""
        if position >= self.total:
            return self.total
        cell = bisect_right(self.ends, position) - 1
        return self.ends[cell] if self.cells[cell].single else position

    def fill(self, capacity: int, shards: int, end, start: int = 0) -> list[int]:
        """Where each shard ends if it takes all that fits."""
        ends = []
        for _ in range(shards):
            start = end(start + capacity)
            ends.append(start)
        return ends

    def smallest_capacity(self, shards: int, end) -> int:
        low, high = -(-self.total // shards), self.total
        while low < high:
            middle = (low + high) // 2
            if self.fill(middle, shards, end)[-1] == self.total:
                high = middle
            else:
                low = middle + 1
        return low

    def doubtful(self, shards: int) -> tuple[int, set[Cell]]:
        """A capacity that surely suffices, and the cells that may hide a smaller one."""
        least, most = (self.smallest_capacity(shards, end) for end in (self.possible_end, self.known_end))
        cells = set()
        earliest = [0, *self.fill(least, shards, self.known_end)]
        latest = [0, *self.fill(most, shards, self.possible_end)]
        for low, high in zip(earliest[:-1], latest[:-1]):
            first = bisect_right(self.ends, low + least) - 1
            last = bisect_left(self.ends, high + most)
            cells.update(c for c in self.cells[first:last] if not c.single)
        return most, cells

    def even_cuts(self, capacity: int, shards: int) -> list[int]:
        """Cut within the capacity, each shard as near as possible to an equal share of what is left."""
        cuts, start = [], 0
        for left in range(shards, 1, -1):
            share = start + (self.total - start) / left
            last = bisect_right(self.ends, start + capacity) - 1
            first = bisect_left(
                range(last),
                True,
                lo=bisect_left(self.ends, start),
                key=lambda i: self.fill(capacity, left - 1, self.known_end, self.ends[i])[-1] == self.total,
            )
            after = bisect_left(self.ends, share)
            nearest = min((max(after - 1, 0), after), key=lambda i: abs(self.ends[i] - share))
            cut = min(max(nearest, first), last)
            start = self.ends[cut]
            cuts.append(cut)
        return cuts


def find_cuts(rows: DataFrame, shards: int) -> list[int]:
    """Least hash of each shard but the first; ``rows`` has ``place`` (the hash) and ``size``.

    The largest shard is as small as whole groups in this order allow.
    """
    cells = _cells(rows, FIRST_BITS)
    while True:
        summary = Summary(cells)
        if not summary.total:
            return []
        capacity, doubtful = summary.doubtful(shards)
        if not doubtful:
            break
        kept = [c for c in cells if c not in doubtful]
        for bits in {c.bits for c in doubtful}:
            prefix = F.shiftrightunsigned("place", HASH_BITS - bits)
            inside = rows.filter(prefix.isin([c.prefix for c in doubtful if c.bits == bits]))
            kept += _cells(inside, bits + SPLIT_BITS)
        cells = kept
    ends = [c.first for c in summary.cells]
    return [ends[cut] if cut < len(ends) else 2**HASH_BITS for cut in summary.even_cuts(capacity, shards)]


def assign_shards(rows: DataFrame, group: str, size: str, shards: int = 16) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number within its shard, from 0 without gaps).

    Rows with equal ``group`` stay in one shard; nulls are a group too. ``size`` is
    a positive integer. The largest shard is as small as whole groups in hash
    order allow, so one huge group fills a shard by itself. Repeated rows each
    get a slot. Earlier columns named ``shard`` or ``slot`` are replaced. An empty
    table gives an empty one. The rows are stored before they are dealt, so leave
    out long columns and join them later.
    """
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"the number of shards must lie between 1 and {MAX_SHARDS}")
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")]).alias("row")
    placed = rows.select(
        row,
        F.xxhash64(F.col(f"`{group}`")).alias("place"),
        F.col(f"`{size}`").cast("long").alias("size"),
        F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().alias("number"),
    )
    # Stored, so that a repeated task can't number the rows anew.
    placed = materialize(placed)
    # Hashes are signed; cuts compare in the order of unsigned numbers once the sign bit is turned.
    turned = F.col("place").bitwiseXOR(F.lit(-(2 ** (HASH_BITS - 1))))
    cuts = [F.lit(cut - 2 ** (HASH_BITS - 1)) for cut in find_cuts(placed, shards) if cut < 2**HASH_BITS]
    shard = sum(((turned >= cut).cast("int") for cut in cuts), F.lit(0))
    dealt = placed.select("row", "part", "number", shard.alias("shard"))

    # Slots: count the rows of each shard in earlier parts, then those before the row in its own.
    # Parts are bounded, whatever group or id their rows share.
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = dealt.groupBy("shard", "part").agg(F.count("*").alias("n"))
    firsts = firsts.select("shard", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    rank = F.row_number().over(Window.partitionBy("shard", "part").orderBy("number"))
    numbered = dealt.withColumn("rank", rank).join(firsts, ["shard", "part"])
    return numbered.select("row.*", "shard", (F.col("first") + F.col("rank") - 1).alias("slot"))
