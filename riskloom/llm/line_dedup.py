"""Remove lines that repeat, exactly or nearly, anywhere in a corpus.

Lines are compared without case and punctuation. Equal ones are counted as one
line. Lines with different numbers are different, however alike they are otherwise. The others are compared by edit distance if they
share one of these:

- a block of the 128-bit SimHash of their words, which is cut into four;
- one of each line's rarest pairs of neighbouring words. So many pairs are taken
  that lines of the required similarity always share one (prefix filter).

Of each group of connected lines, the first occurrence in the corpus (by
``doc_id``, then line) stays. Lines under ``MIN_WORDS`` words, which also holds
for long ones in scripts without spaces, only count as repeats if they are equal
in all but white space. Blank lines always stay.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import text_slices
from riskloom.llm.components import connected_components
from riskloom.llm.words import Words, hash_spans, mix, text_bytes
from riskloom.operators.joins import broadcast_if_small, materialize

MIN_WORDS = 5
MIN_EDIT_SIMILARITY = 0.85
BLOCKS = 4
COUNTERS = 1 << 20
BUCKET_LINES = 20_000
COUNTED_WORDS = 63
COMPANY_STEPS = 32
LEAST_BUCKETS = 48
NOT_A_WORD = re.compile(r"[\x00-/:-@\[-`{-\x7f]+")
NUMBER = re.compile(r"\S*[0-9]\S*")

_AS_IS = np.arange(256, dtype=np.uint8)
_LETTER = _AS_IS.copy()
_LETTER[65:91] += 32
_IN_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])
_PLACE = np.uint64(0xD6E8FEB86659FD93)
# ``size`` counts a line's words, ``place`` those before the part. FAR stands for that many and more, or for no one place.
# ``short`` is the end of a line's key; where lines share it, all of them are compared.
_POSTING = np.dtype([("part", np.uint32), ("short", np.int32), ("size", np.uint8), ("place", np.uint8)])
SHORT_KEY = 0x7FFFFFFF
FAR = 255


def _simhashes(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """128-bit SimHash, as four 32-bit blocks, of the words from each start to the next.

    Lines are cut into runs of up to ``COUNTED_WORDS`` words. All runs add their next
    word at once to binary counters, one per bit, whose digits lie in separate arrays.
    """
    both = np.stack([hashes, mix(hashes ^ _PLACE)], axis=1)
    words = np.diff(np.append(starts, len(hashes)))
    runs = -(-words // COUNTED_WORDS)
    firsts = np.cumsum(runs) - runs
    begin = np.repeat(starts, runs) + COUNTED_WORDS * (np.arange(runs.sum()) - np.repeat(firsts, runs))
    sizes = np.minimum(np.repeat(starts + words, runs) - begin, COUNTED_WORDS)
    order = np.argsort(-sizes, kind="stable")
    digits = np.zeros((COUNTED_WORDS.bit_length(), len(begin), 2), np.uint64)
    for k in range(int(sizes.max(initial=0))):
        live = order[: np.count_nonzero(sizes > k)]
        carry = both[begin[live] + k]
        for digit in digits[: (k + 1).bit_length(), : len(live)]:
            carry, digit[:] = digit & carry, digit ^ carry
    ones = np.zeros((len(begin), 128), np.int32)
    for n, digit in enumerate(digits):
        ones[order] += np.unpackbits(digit.view(np.uint8), axis=1).astype(np.int32) << n
    return np.packbits(2 * np.add.reduceat(ones, firsts, axis=0) > words[:, None], axis=1).view(np.int32)


def _line_starts(content: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where each line of the texts starts."""
    return np.sort(np.concatenate([starts[:-1], np.flatnonzero(content == 10) + 1]), kind="stable")


def _sketches(hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """256 bits per line; each of its words flips one. Lines differ in at most as many bits as words."""
    flips = np.zeros((len(hashes), 4), np.uint64)
    flips[np.arange(len(hashes)), (hashes >> np.uint64(6) & np.uint64(3)).astype(np.int64)] = np.uint64(1) << (hashes & np.uint64(63))
    return np.bitwise_xor.reduceat(flips, at, axis=0)


def _long_lines(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lines with enough words to compare: their positions, word hashes, where each starts in these, and keys."""
    sizes = np.diff(words.offsets)
    kept = np.flatnonzero(sizes >= MIN_WORDS)
    hashes = words.hashes[np.repeat(sizes >= MIN_WORDS, sizes)]
    at = np.cumsum(sizes[kept]) - sizes[kept]
    return kept, hashes, at, _keys(hashes, at, sizes[kept])


def _number_marks(words: Words, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One hash per long line of its words with digits, in any order; 0 if there are none."""
    digit = (words.letters >= 48) & (words.letters <= 57)
    sizes = np.diff(words.offsets)
    number = np.logical_or.reduceat(digit, words.letter_offsets[:-1])[np.repeat(sizes >= MIN_WORDS, sizes)]
    return np.add.reduceat(np.where(number, mix(hashes ^ _PLACE), np.uint64(0)), at)


def _keys(hashes: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One hash for the words from each start to the next."""
    if not len(at):
        return np.empty(0, np.int64)
    powers = np.cumprod(np.full(int(sizes.max()), _PLACE), dtype=np.uint64)
    place = np.arange(len(hashes)) - np.repeat(at, sizes)
    return mix(np.add.reduceat(hashes * powers[place], at)).view(np.int64)


def _short_lines(content: np.ndarray, begins: np.ndarray, short: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and keys of those of the ``short`` lines that aren't blank; only white space is ignored."""
    lengths = np.diff(np.append(begins, len(content)))
    content = content[np.repeat(short, lengths)]
    words = hash_spans(content, np.append(0, np.cumsum(lengths[short])), _AS_IS)
    sizes = np.diff(words.offsets)
    filled = sizes > 0
    # Another start than for long lines, so that the two never count as equal.
    keys = _keys(words.hashes ^ _PLACE, words.offsets[:-1][filled], sizes[filled])
    return np.flatnonzero(short)[filled], keys


def _plain_texts(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def describe_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0), ``key`` (equal for equal lines), ``size`` in words and ``sketch``.

    Short lines have no sketch, blank ones no row.
    """

    def run(batches):
        for part in text_slices(batches):
            content, starts = text_bytes(part.column("text"))
            begins = _line_starts(content, starts)
            # Counted by breaks: empty texts, and empty last lines, begin where the next text does.
            n_lines = np.diff(np.searchsorted(np.flatnonzero(content == 10), starts)) + 1
            doc = np.repeat(np.arange(len(n_lines)), n_lines)
            line = np.arange(len(begins)) - np.repeat(np.cumsum(n_lines) - n_lines, n_lines)
            words = hash_spans(content, np.append(begins, len(content)), _LETTER, _IN_WORD)
            kept, hashes, at, keys = _long_lines(words)
            sketches = _sketches(hashes, at) if len(kept) else np.empty((0, 4), np.uint64)
            few, few_keys = _short_lines(content, begins, np.diff(words.offsets) < MIN_WORDS)
            rows = np.concatenate([kept, few])
            sizes = np.diff(words.offsets)[rows]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id").take(pa.array(doc[rows])),
                    pa.array(line[rows], pa.int32()),
                    pa.array(np.concatenate([keys, few_keys])),
                    pa.array(sizes, pa.int32()),
                    pa.array([row.tobytes() for row in sketches] + [None] * len(few), pa.binary()),
                ],
                ["doc_id", "line", "key", "size", "sketch"],
            )

    return _plain_texts(docs).mapInArrow(run, "doc_id bigint, line int, key bigint, size int, sketch binary")


def _count_words(docs: DataFrame) -> np.ndarray:
    """How often words occur, in ``COUNTERS`` counters by hash."""

    def run(batches):
        counts = np.zeros(COUNTERS, np.int64)
        for part in text_slices(batches):
            words = hash_spans(*text_bytes(part.column("text")), _LETTER, _IN_WORD)
            counts += np.bincount(_counter(words.hashes), minlength=COUNTERS)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], ["counter", "n"])

    found = _plain_texts(docs).mapInArrow(run, "counter int, n bigint").groupBy("counter").agg(F.sum("n").alias("n"))
    # At most one row per counter.
    table, counts = found.toArrow(), np.zeros(COUNTERS, np.float64)
    counts[table.column("counter").to_numpy()] = table.column("n").to_numpy()
    return counts


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(COUNTERS)).astype(np.int64)


def _rare_pairs(hashes: np.ndarray, at: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rarest pairs of neighbouring words of each line: line numbers, hashes and words before them.

    With similarity s, lines of n and m words have at least s(n + m) / 2 words in
    common, and each inserted or deleted word parts at most one pair of these. So
    (1.5s - 1)(n + m) - 1 pairs are in common, where m is at least ns / (2 - s).
    All but that many, and one more, are taken in an order that holds for all lines.
    A pair that a line has several times gets ``FAR`` as its place.
    """
    sizes = np.diff(np.append(at, len(hashes)))
    line = np.repeat(np.arange(len(at)), sizes)
    first = np.flatnonzero(line[1:] == line[:-1])
    times = counts[_counter(hashes)]
    pairs = mix(hashes[first] * _PLACE + hashes[first + 1])
    rarity = np.log2(1 + times[first] * times[first + 1]).astype(np.uint64)
    line = line[first]
    rank = (line.astype(np.uint64) << np.uint64(35)) | (rarity << np.uint64(28)) | (pairs >> np.uint64(36))
    order = np.argsort(rank)
    pairs, again = pairs[order], np.diff(rank[order]) == 0
    before = np.minimum(first - at[line], FAR)[order]
    before[np.append(again, False) | np.append(False, again)] = FAR
    common = np.ceil((1.5 * MIN_EDIT_SIMILARITY - 1) * 2 * sizes / (2 - MIN_EDIT_SIMILARITY) - 1 - 1e-9)
    taken = sizes - np.maximum(common, 1)
    place = np.arange(len(pairs)) - (at - np.arange(len(at)))[line]
    # A pair with a word that occurs once is in no other line.
    met = (np.minimum(times[first], times[first + 1]) > 1)[order]
    chosen = (place < taken[line]) & met
    return line[chosen], pairs[chosen], before[chosen]


def _may_align(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether lines that have a part in common there can have enough words in common before and after it."""
    n, m = a["size"].astype(np.int32), b["size"].astype(np.int32)
    i, j = a["place"].astype(np.int32), b["place"].astype(np.int32)
    common = np.where((i == FAR) | (j == FAR), np.minimum(n, m), np.minimum(i, j) + np.minimum(n - i, m - j))
    # The true size of the longer line may be anything from FAR on, so only the least is held against it.
    return common >= MIN_EDIT_SIMILARITY * (n + m) / 2 - 1e-9


def _with_company(rows: np.ndarray) -> np.ndarray:
    """Which rows may align with another of their part. The rows are sorted by part and size.

    Rows still undecided after ``COMPANY_STEPS`` neighbours on each side are kept too, as later steps compare them in full.
    """
    kept, left = np.zeros(len(rows), bool), np.arange(len(rows))
    for step in range(1, COMPANY_STEPS + 1):
        going = np.zeros(len(left), bool)
        for other in (left - step, left + step):
            here = np.flatnonzero((other >= 0) & (other < len(rows)))
            here = here[rows["part"][left[here]] == rows["part"][other[here]]]
            a, b = rows[left[here]], rows[other[here]]
            match = here[_may_align(a, b)]
            kept[left[match]] = kept[other[match]] = True
            # Rows further on differ more in size.
            low, high = np.minimum(a["size"], b["size"]), np.maximum(a["size"], b["size"])
            going[here[low * (2 - MIN_EDIT_SIMILARITY) >= high * MIN_EDIT_SIMILARITY - 1e-6]] = True
        left = left[going & ~kept[left]]
    kept[left] = True
    return kept


def _pack(rows: np.ndarray) -> bytes:
    """The rows, sorted by part, byte by byte of each column; parts as steps, whose high bytes are mostly 0 and compress away."""
    steps = np.diff(rows["part"], prepend=np.uint32(0))
    return steps.view(np.uint8).reshape(-1, 4).T.tobytes() + b"".join(rows[c].tobytes() for c in ("short", "size", "place"))


def _unpack(data: bytes) -> np.ndarray:
    rows = np.empty(len(data) // _POSTING.itemsize, _POSTING)
    steps, short, size, place = np.split(np.frombuffer(data, np.uint8), np.array([4, 8, 9]) * len(rows))
    rows["part"] = np.cumsum(np.ascontiguousarray(steps.reshape(4, -1).T).view(np.uint32).ravel(), dtype=np.uint32)
    rows["short"], rows["size"], rows["place"] = short.view(np.int32), size, place
    return rows


def _shared_parts(table: pa.Table) -> pa.Table:
    """For one bucket: the groups of lines that may be similar and have a block or word pair in common, each group once."""
    rows = np.concatenate([_unpack(r) for r in table.column("postings").to_pylist()])
    rows = rows[np.lexsort((rows["place"], rows["short"], rows["size"], rows["part"]))]
    rows = rows[np.append(True, rows[1:] != rows[:-1])]
    same = rows["part"][1:] == rows["part"][:-1]
    rows = rows[np.append(same, False) | np.append(False, same)]
    rows = rows[_with_company(rows)]
    starts = np.flatnonzero(np.append(True, rows["part"][1:] != rows["part"][:-1])[: len(rows)])
    # The same for the same lines, whichever part they share.
    members = mix(rows["short"].astype(np.uint64) + _PLACE)
    value = mix(np.add.reduceat(members, starts)).view(np.int64) if len(starts) else np.empty(0, np.int64)
    lines = pa.ListArray.from_arrays(pa.array(np.append(starts, len(rows)), pa.int32()), pa.array(rows["short"]))
    _, first = np.unique(value, return_index=True)
    return pa.table({"value": value, "lines": lines}).take(pa.array(first))


def lines_with_shared_parts(docs: DataFrame, n_lines: int) -> DataFrame:
    """``value`` and ``short`` key of the lines that share a SimHash block or one of their rarest word pairs.

    Similar lines share many of these. Each group of lines is listed once, however much they share.
    """
    counts = _count_words(docs)
    n_buckets = LEAST_BUCKETS + n_lines // BUCKET_LINES

    def run(batches):
        for part in text_slices(batches):
            content, starts = text_bytes(part.column("text"))
            begins = np.append(_line_starts(content, starts), len(content))
            words = hash_spans(content, begins, _LETTER, _IN_WORD)
            _, hashes, at, keys = _long_lines(words)
            if not len(at):
                continue
            line, parts, place = _rare_pairs(hashes, at, counts)
            blocks = mix(_simhashes(hashes, at).view(np.uint32) + (np.arange(BLOCKS, dtype=np.uint64) << np.uint64(32)))
            line = np.concatenate([line, np.repeat(np.arange(len(at)), BLOCKS)])
            place = np.concatenate([place, np.full(blocks.size, FAR)])
            sizes = np.minimum(np.diff(np.append(at, len(hashes))), FAR)
            place[sizes[line] == FAR] = FAR
            # Only lines with the same numbers can be similar, so only those meet.
            parts = mix(np.concatenate([parts, blocks.ravel()]) + _number_marks(words, hashes, at)[line])
            _, first = np.unique(keys, return_index=True)
            new = np.isin(line, first)
            line, parts, place = line[new], parts[new], place[new]
            bucket = (parts >> np.uint64(32)) % np.uint64(n_buckets)
            order = np.lexsort((parts.astype(np.uint32), bucket))
            postings = np.empty(len(order), _POSTING)
            postings["part"], postings["short"] = parts[order].astype(np.uint32), keys[line[order]] & SHORT_KEY
            postings["size"], postings["place"] = sizes[line[order]], place[order]
            cuts = np.searchsorted(bucket[order], np.arange(n_buckets + 1))
            held = np.flatnonzero(np.diff(cuts))
            data = [_pack(postings[cuts[b] : cuts[b + 1]]) for b in held]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.int64()), pa.array(data, pa.binary())], ["bucket", "postings"])

    dealt = _plain_texts(docs).mapInArrow(run, "bucket bigint, postings binary")
    groups = dealt.groupBy("bucket").applyInArrow(_shared_parts, "value bigint, lines array<int>")
    return groups.dropDuplicates(["value"]).select("value", F.explode("lines").alias("short"))


def edit_similarity(a: list[str], b: list[str]) -> float:
    """1 less the share of words to insert or delete to get from one to the other.

    The longest common subsequence is found row by row, a whole row being one
    integer, so very long lines stay cheap.
    """
    places: dict[str, int] = {}
    for i, word in enumerate(a):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for word in b:
        hits = row & places.get(word, 0)
        row = (row + hits | row - hits) & full
    common = len(a) - row.bit_count()
    return 2 * common / (len(a) + len(b)) if a or b else 1.0


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of line keys whose texts are alike by edit distance."""

    def run(batches):
        for batch in batches:
            both = zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist())
            alike = [
                NUMBER.findall(a) == NUMBER.findall(b) and edit_similarity(a.split(), b.split()) >= MIN_EDIT_SIMILARITY
                for a, b in both
            ]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    return (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("line_text").alias("text_a")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("line_text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a bigint, b bigint")
    )


def _wanted_lines(batches):
    """The plain words of the lines that ``wanted`` lists for each text."""
    for batch in batches:
        keys, found = [], []
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            lines = text.split("\n")
            for item in wanted:
                keys.append(item["key"])
                found.append(NOT_A_WORD.sub(" ", lines[item["line"]].lower()))
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.string())], ["key", "line_text"])


def _alike(table: pa.Table):
    """Positions of rows with one ``value`` whose lines may be similar by size and sketch, in steps.

    The table is sorted by ``value`` and ``key``. Each step compares all rows with
    those a fixed number of places further on.
    """
    value, root = table.column("value").to_numpy(), table.column("root").to_numpy()
    size = table.column("size").to_numpy()
    sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(-1, 4)
    a, step = np.arange(len(value)), 0
    while len(a):
        step += 1
        a = a[a + step < len(value)]
        a = a[value[a] == value[a + step]]
        for part in np.array_split(a, len(a) // 1_000_000 + 1):
            part = part[root[part] != root[part + step]]
            apart = np.bitwise_count(sketch[part] ^ sketch[part + step]).sum(1, dtype=np.int64)
            most = (1 - MIN_EDIT_SIMILARITY) * (size[part] + size[part + step]) + 1e-9
            part = part[np.maximum(apart, np.abs(size[part] - size[part + step])) <= most]
            yield part, part + step


def _first_partners(table: pa.Table) -> pa.Table:
    """The rows that may be similar to another, each with the first such line as ``partner``."""
    table = table.sort_by([("value", "ascending"), ("key", "ascending")])
    partner = np.full(table.num_rows, -1)
    for a, b in _alike(table):
        partner[a] = np.where(partner[a] < 0, a, partner[a])
        partner[b] = a
    held, key = np.flatnonzero(partner >= 0), table.column("key").to_numpy()
    return pa.table({"value": table.column("value").to_numpy()[held], "key": key[held], "partner": key[partner[held]]})


def _all_partners(table: pa.Table) -> pa.Table:
    """All pairs of rows that may be similar and aren't connected yet."""
    table = table.sort_by([("value", "ascending"), ("key", "ascending")])
    key = table.column("key").to_numpy()
    pairs = [np.empty((0, 2), np.int64), *(np.stack([key[a], key[b]], 1) for a, b in _alike(table))]
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def link_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Links between different lines that connect all similar ones.

    Of the lines that share a block or word pair, each is first compared with one
    that may be similar, which connects most of a large group. Then those that may
    be similar and are still apart are compared.
    """
    long_lines = distinct_lines.filter("sketch is not null")
    n_lines = long_lines.count()
    looks = broadcast_if_small(long_lines.select("key", "size", "sketch"))
    bucket = F.pmod(F.xxhash64("value"), F.lit(LEAST_BUCKETS + n_lines // BUCKET_LINES)).alias("bucket")

    short = F.col("key").bitwiseAND(F.lit(SHORT_KEY)).cast("int").alias("short")
    shared = lines_with_shared_parts(docs, n_lines).join(looks.select(short, "*"), "short")
    near = shared.select(bucket, "value", "key", F.col("key").alias("root"), "size", "sketch").groupBy("bucket")
    near = materialize(near.applyInArrow(_first_partners, "value bigint, key bigint, partner bigint"))
    wanted = (
        distinct_lines.join(near.select("key").distinct(), "key")
        .groupBy(F.col("first.doc_id").alias("doc_id"))
        .agg(F.collect_list(F.struct("key", "first.line")).alias("wanted"))
    )
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted), "doc_id")
    texts = materialize(texts.mapInArrow(_wanted_lines, "key bigint, line_text string").dropDuplicates(["key"]))
    first = near.filter("key != partner").select(F.greatest("key", "partner").alias("a"), F.least("key", "partner").alias("b"))
    links = materialize(_similar(first.distinct(), texts))
    roots = connected_components(links).withColumnRenamed("node", "key")
    left = near.select("value", "key").join(looks, "key").join(roots, "key", "left")
    left = left.select(bucket, "value", "key", F.coalesce("root", "key").alias("root"), "size", "sketch")
    others = left.groupBy("bucket").applyInArrow(_all_partners, "a bigint, b bigint")
    others = others.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    return links.union(_similar(others.join(first, ["a", "b"], "left_anti"), texts))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``line`` of every line that repeats an earlier one."""
    lines = materialize(describe_lines(docs))
    distinct_lines = lines.groupBy("key").agg(
        F.min(F.struct("doc_id", "line")).alias("first"),
        F.count("*").alias("n"),
        F.first("size").alias("size"),
        F.first("sketch").alias("sketch"),
    )
    distinct_lines = materialize(distinct_lines)
    roots = connected_components(link_lines(docs, distinct_lines)).withColumnRenamed("node", "key")
    grouped = distinct_lines.select("key", "first", "n").join(roots, "key", "left")
    repeated = grouped.filter("n > 1 or root is not null").withColumn("root", F.coalesce("root", "key"))
    stays = repeated.groupBy("root").agg(F.min("first").alias("stays"))
    marked = repeated.join(stays, "root").select("key", "stays")
    return (
        lines.select("key", "doc_id", "line")
        .join(broadcast_if_small(marked), "key")
        .filter(F.struct("doc_id", "line") != F.col("stays"))
        .select("doc_id", "line")
        .distinct()
    )


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines cut from ``text``, and the number of them as ``removed_lines``.

    Every row and all other columns stay, but for an earlier ``removed_lines``; a
    document may be left with an empty text. Null texts stay null. Rows with a
    null ``doc_id`` are neither compared nor changed. Rows that repeat a
    ``doc_id`` are one document and keep the same lines.
    """
    cuts = repeated_lines(docs).groupBy("doc_id").agg(F.collect_list("line").alias("_cut"))
    cuts = broadcast_if_small(cuts.withColumnRenamed("doc_id", "_cut_id"))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_cut"))
    text = F.transform(F.array(lines), lambda all_: F.array_join(F.transform(left, lambda i: F.get(all_, i)), "\n"))[0]
    joined = docs.drop("removed_lines").join(cuts, F.col("doc_id") == F.col("_cut_id"), "left")
    return joined.withColumns(
        {
            "text": F.when(F.col("_cut").isNull(), F.col("text")).otherwise(text),
            "removed_lines": F.coalesce(F.size("_cut"), F.lit(0)).cast("long"),
        }
    ).drop("_cut", "_cut_id")
