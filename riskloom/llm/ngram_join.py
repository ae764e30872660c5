"""Similarity join of documents on word shingles by T-occurrence search.

Two documents link when the Jaccard similarity of their shingle sets reaches
``MIN_SIMILARITY``. The join is exact:

1. Documents with equal sets are taken as one.
2. A document can only link if at least that share of its shingles occurs in
   other sets too. Shingles are counted in hash buckets, and documents below it
   are left out; passages that many documents share don't get past this.
3. The rest fall into groups that share a signature, so linked documents are always
   in one group. A signature stands for all shingles in one of many small hash ranges:
   linked documents differ in too few shingles to differ in every range, while a
   short passage in common seldom fills one. Short documents share a shingle among
   their lowest-hashed ones instead (prefix filter).
4. Within a group, documents query the others' inverted lists for those that
   reach the required overlap (DivideSkip: merge the short lists by counting,
   binary-probe the long ones). A document linked to a queried one is connected, and needs a
   query of its own only if it is half-similar to another: by the triangle
   inequality of Jaccard distance, no link can escape otherwise. A group that is
   wholly connected needs no further query. Groups of up to ``SHARD_SHINGLES`` are
   finished in one task.
5. Larger groups are dealt into shards, which are first connected each for itself.
   Every set is then linked to a centre: a set that was queried in its shard. Trees
   of different shards can only be linked if they have centres that are similar to
   at least ``CENTRE_SIMILARITY``, again by the triangle inequality. So the centres
   of a group are compared, and only the trees that this leaves in doubt are
   searched across shards, a set of queries at a time. No task holds a group whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import text_slices
from riskloom.llm.components import connected_components
from riskloom.llm.words import mix, shingle_sets
from riskloom.operators.joins import broadcast_if_small, materialize

MIN_SIMILARITY = 0.75
# With this similarity to a queried document, a link to one of its partners is still possible.
HALF_SIMILARITY = 0.5
# Linked sets have centres at least this similar: each of the three steps between these is a link.
CENTRE_SIMILARITY = 0.25
BUCKET_SHINGLES = 2_000_000
SHARD_SHINGLES = 4_000_000
FIRST_QUERIES = 256
# Sizes of linked sets are at most one class apart, as this is more than 1 / MIN_SIMILARITY.
CLASS_RATIO = 1.34
# Hash ranges per shingle of the largest set of a class. Classes up to SMALL_SET have too few for the rule to hold.
RANGES_PER_SHINGLE = 0.6
SMALL_SET = 128


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def _set_key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def describe_sets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_key``, which is equal for equal sets."""

    def run(batches):
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"))
            sizes, keys = pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_key, sets), pa.int64())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, keys], ["doc_id", "n_shingles", "set_key"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, n_shingles bigint, set_key bigint")


def _bucket_rows(sets: list[np.ndarray], keys: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """One row per bucket with the shingles of several documents.

    ``rest`` identifies a shingle in its bucket. ``key`` is its set, or 0 if several
    of these documents have it; those are counted at once, in ``known``.
    """
    _, first = np.unique(keys, return_index=True)
    held = [i for i in first.tolist() if len(sets[i])]
    shingles = np.concatenate([sets[i] for i in held]) if held else np.empty(0, np.uint64)
    owner = np.repeat(keys[held], [len(sets[i]) for i in held])
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    new = np.append(True, shingles[1:] != shingles[:-1])[: len(shingles)]
    starts = np.flatnonzero(new)
    counts = np.diff(np.append(starts, len(shingles)))
    shared = np.repeat(counts > 1, counts)
    known_key, known_count = np.unique(owner[shared], return_counts=True)
    shingles, owner = shingles[starts], np.where(counts > 1, 0, owner[starts])
    bucket = ((shingles >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
    cuts = np.searchsorted(bucket, np.arange(n_buckets + 1))
    rest = shingles.astype(np.uint32)
    rows = []
    for b, (i, j) in enumerate(zip(cuts, cuts[1:])):
        if j > i:
            by_key = np.argsort(owner[i:j], kind="stable")
            found, sizes = np.unique(owner[i:j], return_counts=True)
            rows.append((b, rest[i:j][by_key].tobytes(), found.tobytes(), sizes.astype(np.uint32).tobytes(), False))
    if len(known_key):
        spread = int(known_key[0]) % n_buckets
        rows.append((spread, b"", known_key.tobytes(), known_count.astype(np.uint32).tobytes(), True))
    columns = list(zip(*rows)) if rows else [[]] * 5
    types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.bool_()]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "rest", "keys", "sizes", "known"]
    )


def _count_shared(table: pa.Table) -> pa.Table:
    """For one bucket: how many shingles of each set also occur in another set."""
    rest, owner, out_keys, out_counts = [], [], [], []
    for r, k, s, known in zip(*[table.column(c).to_pylist() for c in ("rest", "keys", "sizes", "known")]):
        keys, sizes = np.frombuffer(k, np.int64), np.frombuffer(s, np.uint32)
        if known:
            out_keys.append(keys)
            out_counts.append(sizes.astype(np.int64))
        else:
            rest.append(np.frombuffer(r, np.uint32))
            owner.append(np.repeat(keys, sizes))
    if rest:
        rest, owner = np.concatenate(rest), np.concatenate(owner)
        order = np.argsort(rest, kind="stable")
        rest, owner = rest[order], owner[order]
        starts = np.flatnonzero(np.append(True, rest[1:] != rest[:-1]))
        lowest, highest = np.minimum.reduceat(owner, starts), np.maximum.reduceat(owner, starts)
        counts = np.diff(np.append(starts, len(rest)))
        several = (lowest != highest) | (lowest == 0)
        lone = np.repeat(~several | (counts == 1), counts)
        # A set that occurs in several places counts each of its shingles once.
        pairs = np.unique(np.stack([owner[~lone], rest[~lone].astype(np.int64)]), axis=1)[0]
        keys, counts = np.unique(pairs[pairs != 0], return_counts=True)
        out_keys.append(keys)
        out_counts.append(counts)
    return pa.table(
        {
            "set_key": pa.array(np.concatenate(out_keys or [np.empty(0, np.int64)]), pa.int64()),
            "shared": pa.array(np.concatenate(out_counts or [np.empty(0, np.int64)]), pa.int64()),
        }
    )


def sets_with_company(docs: DataFrame, described: DataFrame) -> DataFrame:
    """``set_key`` of the sets with enough shingles that occur in other sets."""
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = int(total // BUCKET_SHINGLES) + 1

    def run(batches):
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"))
            yield _bucket_rows(sets, np.array([_set_key(s) for s in sets], np.int64), n_buckets)

    rows = _texts(docs).mapInArrow(run, "bucket bigint, rest binary, keys binary, sizes binary, known boolean")
    counted = rows.groupBy("bucket").applyInArrow(_count_shared, "set_key bigint, shared bigint")
    sizes = described.groupBy("set_key").agg(F.first("n_shingles").alias("n_shingles"))
    shared = counted.groupBy("set_key").agg(F.sum("shared").alias("shared"))
    return shared.join(sizes, "set_key").filter(F.col("shared") >= MIN_SIMILARITY * F.col("n_shingles")).select("set_key")


def search(index: list[np.ndarray], query: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``index`` of sets with at least ``similarity`` to ``query``, and their overlaps."""
    return _Lists(index).search(query, similarity)


class _Lists:
    """Inverted lists of the shingles of some sets."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], np.int64)
        shingles = np.concatenate(sets) if sets else np.empty(0, np.uint64)
        order = np.argsort(shingles, kind="stable")
        self.shingles = shingles[order]
        self.docs = np.repeat(np.arange(len(sets)), self.sizes)[order]

    def search(self, query: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
        low = np.searchsorted(self.shingles, query, "left")
        length = np.searchsorted(self.shingles, query, "right") - low
        needed = int(np.ceil(similarity * len(query) - 1e-9))  # overlap >= similarity * union >= this
        by_length = np.argsort(-length, kind="stable")
        # DivideSkip: what is only in the long lists can't reach the overlap.
        n_long = min(needed - 1, int(np.count_nonzero(length > max(8, len(self.sizes) // 4))))
        long, short = by_length[:n_long], by_length[n_long:]
        reach = length[short]
        at = np.repeat(low[short] - np.append(0, np.cumsum(reach)[:-1]), reach) + np.arange(reach.sum())
        overlap = np.bincount(self.docs[at], minlength=len(self.sizes))
        found = np.flatnonzero(overlap >= max(1, needed - n_long))
        overlap = overlap[found]
        for k in long:
            if not len(found):
                break
            members = self.docs[low[k] : low[k] + length[k]]
            place = np.searchsorted(members, found)
            overlap = overlap + (members[np.minimum(place, len(members) - 1)] == found)
        enough = overlap >= similarity * (self.sizes[found] + len(query) - overlap) - 1e-9
        return found[enough], overlap[enough]


class _Forest:
    """Keeps only links that connect what wasn't connected before."""

    def __init__(self, size: int):
        self.parent = list(range(size))
        self.trees = size
        self.links: list[tuple[int, int]] = []

    def root(self, node: int) -> int:
        while self.parent[node] != node:
            self.parent[node] = node = self.parent[self.parent[node]]
        return node

    def link(self, a: int, b: int) -> None:
        one, other = self.root(a), self.root(b)
        if one != other:
            self.parent[other] = one
            self.trees -= 1
            self.links.append((a, b))


def _split_by_link(size: int, sizes: np.ndarray, overlap: np.ndarray) -> np.ndarray:
    return 100 * overlap >= 100 * MIN_SIMILARITY * (size + sizes - overlap)


def connect_sets(sets: list[np.ndarray]) -> tuple[_Forest, list[int]]:
    """Trees of all linked ``sets``, and centres: every other set is linked to one of these."""
    lists, forest, centres = _Lists(sets), _Forest(len(sets)), []
    covered, flagged = np.zeros(len(sets), bool), np.zeros(len(sets), bool)
    for i, query in enumerate(sets):
        if forest.trees == 1:
            break
        if covered[i] and not flagged[i]:
            continue
        # Only a search for half-similar sets can spare others their own.
        spares = not covered[i]
        found, overlap = lists.search(query, HALF_SIMILARITY if spares else MIN_SIMILARITY)
        linked = _split_by_link(len(query), lists.sizes[found], overlap)
        if spares:
            centres.append(i)
            covered[found[linked]] = True
            flagged[found[~linked]] = True
        for other in found[linked].tolist():
            forest.link(i, other)
    return forest, centres + np.flatnonzero(~covered).tolist()


def _link_table(a: list, b: list, linked: list) -> pa.Table:
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64()), "linked": pa.array(linked, pa.bool_())})


def _connect_group(table: pa.Table) -> pa.Table:
    """Finish a group that fits one task."""
    keys = table.column("set_key").to_pylist()
    links = connect_sets([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()])[0].links
    return _link_table([keys[a] for a, _ in links], [keys[b] for _, b in links], [True] * len(links))


def _connect_shard(table: pa.Table) -> pa.Table:
    """The ``tree`` of each set of one shard, named by one of its sets; centres come with their shingles."""
    keys, data = table.column("set_key").to_pylist(), table.column("shingles").to_pylist()
    forest, centres = connect_sets([np.frombuffer(s, np.uint64) for s in data])
    centres = set(centres)
    columns = {
        "root": table.column("root"),
        "set_key": table.column("set_key"),
        "tree": pa.array([keys[forest.root(i)] for i in range(len(keys))], pa.int64()),
        "shingles": pa.array([s if i in centres else None for i, s in enumerate(data)], pa.binary()),
    }
    return pa.table(columns)


def _compare_centres(table: pa.Table) -> pa.Table:
    """Links between the trees of one group, and (not ``linked``) those that may have further ones."""
    trees, at = np.unique(table.column("tree").to_numpy(), return_inverse=True)
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    lists, forest, doubtful = _Lists(sets), _Forest(len(trees)), set()
    for i, query in enumerate(sets):
        if forest.trees == 1:
            break
        for other in np.unique(at[lists.search(query, MIN_SIMILARITY)[0]]).tolist():
            forest.link(int(at[i]), other)
    joined = np.array([forest.root(tree) for tree in range(len(trees))])[at]
    for i, query in enumerate(sets if forest.trees > 1 else []):
        near = lists.search(query, CENTRE_SIMILARITY)[0]
        doubtful.update(at[near[joined[near] != joined[i]]].tolist())
    a, b = [int(trees[i]) for i, _ in forest.links], [int(trees[i]) for _, i in forest.links]
    rest = [int(trees[i]) for i in doubtful]
    return _link_table(a + rest, b + rest, [True] * len(a) + [False] * len(rest))


def _search_shard(table: pa.Table) -> pa.Table:
    """Query one shard of a large group with the group's current queries.

    Every member linked to a query is in some link as ``b``; one that is only
    half-similar to a query is listed once, as not linked.
    """
    rows = table.to_pydict()
    keys, sets = rows["set_key"], [np.frombuffer(s, np.uint64) for s in rows["shingles"]]
    members = np.array([i for i, q in enumerate(rows["is_query"]) if not q], np.int64)
    lists, forest, half = _Lists([sets[i] for i in members]), _Forest(len(sets)), set()
    for i, is_query in enumerate(rows["is_query"]):
        if is_query:
            found, overlap = lists.search(sets[i], HALF_SIMILARITY)
            linked = _split_by_link(len(sets[i]), lists.sizes[found], overlap)
            half.update(members[found[~linked]].tolist())
            for other in members[found[linked]].tolist():
                if keys[other] != keys[i]:
                    forest.link(i, other)
    a, b = [keys[i] for i, _ in forest.links], [keys[i] for _, i in forest.links]
    return _link_table(a + [None] * len(half), b + [keys[i] for i in half], [True] * len(a) + [False] * len(half))


def signatures(shingles: np.ndarray) -> np.ndarray:
    """Hashes of which two linked sets have at least one in common.

    Linked sets of n and m shingles differ in up to (1 - s) / (1 + s) * (n + m) of
    them, so in no more hash ranges than that. One more of the filled ranges is
    taken, those with the most shingles first: an order that holds for all sets.
    """
    n, found = len(shingles), []
    own = int(np.log(n) / np.log(CLASS_RATIO))
    for size_class in (own, own + 1):  # that of the larger of two linked sets
        largest = CLASS_RATIO ** (size_class + 1)
        if largest <= SMALL_SET:
            found.append(shingles[: n - int(np.ceil(MIN_SIMILARITY * n - 1e-9)) + 1])
            continue
        ranges = (shingles >> np.uint64(32)) * np.uint64(RANGES_PER_SHINGLE * largest) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        filled = mix(np.add.reduceat(shingles, starts) + np.uint64(size_class))
        apart = (1 - MIN_SIMILARITY) / (1 + MIN_SIMILARITY) * (n + min(n / MIN_SIMILARITY, largest))
        order = np.lexsort((filled, -np.diff(np.append(starts, n))))
        found.append(filled[order[: int(apart + 1e-9) + 1]])
    return np.unique(np.concatenate(found)).view(np.int64)


def _signature_groups(sets: DataFrame) -> DataFrame:
    """``set_key`` and ``root`` of the groups that share a signature."""

    def run(batches):
        for batch in batches:
            keys, found = [], []
            for key, data in zip(batch.column("set_key").to_pylist(), batch.column("shingles").to_pylist()):
                found.append(signatures(np.frombuffer(data, np.uint64)))
                keys.append(np.full(len(found[-1]), key))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys), pa.int64()), pa.array(np.concatenate(found), pa.int64())],
                    ["set_key", "signature"],
                )

    postings = sets.select("set_key", "shingles").mapInArrow(run, "set_key bigint, signature bigint")
    hubs = postings.groupBy("signature").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("last"))
    edges = postings.join(hubs.filter("hub != last"), "signature").select(F.col("set_key").alias("a"), F.col("hub").alias("b"))
    return connected_components(edges).withColumnRenamed("node", "set_key")


def find_links(docs: DataFrame, described: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between set keys that connect all linked sets."""
    keep = materialize(sets_with_company(docs, described))
    chosen = described.join(keep, "set_key").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    # An id doesn't tell which set a text has: rows may have none, or repeat one.
    def run(batches):
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"))
            keys, data = pa.array(map(_set_key, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([keys, data], ["set_key", "shingles"])

    texts = _texts(docs)
    ids = broadcast_if_small(chosen.select("doc_id").distinct())
    texts = texts.join(ids, "doc_id", "left_semi").union(texts.filter("doc_id is null"))
    sets = texts.mapInArrow(run, "set_key bigint, shingles binary").join(broadcast_if_small(keep), "set_key", "left_semi")
    sets = materialize(sets.dropDuplicates(["set_key"]))
    groups = _signature_groups(sets)
    sizes = groups.join(described.select("set_key", "n_shingles").distinct(), "set_key").groupBy("root")
    sizes = sizes.agg(F.ceil(F.sum("n_shingles") / SHARD_SHINGLES).alias("shards"))
    placed = broadcast_if_small(groups.join(sizes, "root"))
    members = sets.join(placed, "set_key")
    schema = "a bigint, b bigint, linked boolean"
    links = members.filter("shards = 1").groupBy("root").applyInArrow(_connect_group, schema).select("a", "b")
    if placed.filter("shards > 1").isEmpty():
        return links
    return materialize(links).union(_connect_large_groups(members.filter("shards > 1")))


def _unconnected(members: DataFrame, links: DataFrame) -> DataFrame:
    """``root`` of the groups that the links don't connect as a whole."""
    trees = members.join(connected_components(links).select(F.col("node").alias("set_key"), F.col("root").alias("tree")), "set_key", "left")
    tree = F.coalesce("tree", "set_key")
    return trees.groupBy("root").agg(F.min(tree).alias("low"), F.max(tree).alias("high")).filter("low < high").select("root")


def _connect_large_groups(members: DataFrame) -> DataFrame:
    """Links that connect the linked sets of groups too large for one task."""
    shards = members.groupBy("root", F.pmod(F.xxhash64("set_key"), F.col("shards")).alias("shard"))
    placed = materialize(shards.applyInArrow(_connect_shard, "root bigint, set_key bigint, tree bigint, shingles binary"))
    links = placed.filter("set_key != tree").select(F.col("tree").alias("a"), F.col("set_key").alias("b"))
    centres = placed.filter("shingles is not null").select("root", "tree", "shingles")
    sizes = centres.groupBy("root").agg((F.sum(F.length("shingles")) / 8 <= SHARD_SHINGLES).alias("fits"))
    centres = centres.join(broadcast_if_small(sizes), "root")
    compared = centres.filter("fits").groupBy("root").applyInArrow(_compare_centres, "a bigint, b bigint, linked boolean")
    compared = materialize(compared)
    links = links.union(compared.filter("linked").select("a", "b"))
    # Centres too many for one task leave all their trees in doubt.
    doubtful = compared.filter("not linked").select(F.col("a").alias("tree"))
    doubtful = materialize(doubtful.union(centres.filter("not fits").select("tree")).distinct())
    if doubtful.isEmpty():
        return links
    rest = members.join(placed.join(doubtful, "tree").select("set_key"), "set_key", "left_semi").drop("shards")
    sizes = rest.groupBy("root").agg(F.ceil(F.sum(F.length("shingles")) / 8 / SHARD_SHINGLES).alias("shards"))
    return links.union(_search_shards(rest.join(broadcast_if_small(sizes), "root")))


def _search_shards(members: DataFrame) -> DataFrame:
    """Links that connect the linked sets of groups, found by searching all their shards for some sets at a time."""
    members = materialize(members.withColumn("shard", F.pmod(F.xxhash64("set_key"), F.col("shards"))))
    places = materialize(members.select("root", "set_key"))
    due, asked, links, flagged, queries = places, None, None, None, FIRST_QUERIES
    while True:
        turn = F.row_number().over(Window.partitionBy("root").orderBy(F.xxhash64("set_key")))
        now = materialize(due.withColumn("turn", turn).filter(F.col("turn") <= queries).select("root", "set_key"))
        copies = members.join(now, ["root", "set_key"]).withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
        columns = ["root", "shard", "set_key", "shingles"]
        both = members.join(now.select("root").distinct(), "root", "left_semi").select(*columns, F.lit(False).alias("is_query"))
        both = both.union(copies.select(*columns, F.lit(True)))
        found = materialize(both.groupBy("root", "shard").applyInArrow(_search_shard, "a bigint, b bigint, linked boolean"))
        new = found.filter("linked").select("a", "b")
        links = new if links is None else links.union(new)
        asked = now if asked is None else asked.union(now)
        covered = links.select(F.col("b").alias("set_key")).distinct()
        half = found.filter("not linked").select(F.col("b").alias("set_key"))
        flagged = half if flagged is None else flagged.union(half)
        # Due: never asked, and either linked to no query so far or half-similar to one.
        open_ = places.join(_unconnected(places, links), "root", "left_semi").join(asked.select("set_key"), "set_key", "left_anti")
        loose = open_.join(covered, "set_key", "left_anti")
        due = materialize(loose.union(open_.join(flagged.distinct(), "set_key", "left_semi")).distinct().select("root", "set_key"))
        if due.isEmpty():
            return links
        queries *= 4


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's own
    included. Texts without words, and null texts, link with nothing. Repeated
    rows have equal sets, so they share a component. Rows with a null id take
    part like others but never name a component, unless all its ids are null.
    """
    described = materialize(describe_sets(docs))
    worded = described.filter("n_shingles > 0")
    roots = connected_components(find_links(docs, worded))
    first = worded.groupBy("set_key").agg(F.min("doc_id").alias("first"))
    named = first.join(roots.withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key")
    )
    names = named.groupBy("root").agg(F.min("first").alias("component_id"))
    components = named.join(names, "root").select("set_key", "component_id")
    alone = described.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return worded.join(components, "set_key").select("doc_id", "n_shingles", "component_id").union(alone)


def keep_one_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id names their component: one document of each group."""
    kept = link_documents(docs).filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")
