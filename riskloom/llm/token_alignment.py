"""Align the tokens of two tokenizers by the bytes they cover.

Where tokens of both end at the same byte, a group closes. A byte range of a
text gives a fragment: the open tokens up to its first common end, the groups
closed within it, and the open tokens after its last common end. Joining two
neighbouring fragments closes the group between them, and it doesn't matter
which neighbours are joined first. So the ranges of a text are joined as a tree,
and the parts of a very long text are read by different tasks and then joined.

Two tokens are linked where their bytes overlap. ``align`` also tells, for each
document, how common its links are in the whole corpus.
"""

from __future__ import annotations

import hashlib
import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import sentencepiece
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import text_slices
from riskloom.llm.vocabularies import encoder, token_sizes
from riskloom.operators.joins import materialize

# Bytes of text that one fragment covers before it is joined with others.
RANGE_BYTES = 64 << 10
# Longer texts are cut into parts of about this many characters, read by different tasks.
PART_CHARS = 1 << 20
# Fragments joined in one task at each level. Four levels are enough for the longest possible text.
FAN_IN = 8
LEVELS = 4
# Text bytes whose distinct links are counted and looked up together.
COUNTED_BYTES = 16 << 20
# Characters of the words that each Python worker remembers with their tokens.
KNOWN_CHARS = 4 << 20

SPACE = "▁"
# A space and all that follows up to the next space that comes after another kind of character.
# No token of either kind spans such a place.
WORD = re.compile(r" (?:[^ ]++|(?<=\s) )*+")

ALIGNED = (
    "doc_id {key}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, slice bigint, links binary"
)
RESULT = (
    "doc_id {key}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
)


class TokenPair:
    """Both tokenizers: ids and byte sizes of the tokens of any text."""

    def __init__(self, first: bytes, second: bytes):
        self.first = encoder(first)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=second)
        self.first_sizes = np.array(token_sizes(first))
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE in piece.lstrip(SPACE) for piece in pieces):
            raise ValueError("the second vocabulary has tokens that span words")
        self.lone_space = [self.second.piece_to_id(SPACE)]
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.second_sizes = np.array([len(b) for b in self.second_bytes])
        self.forget()

    def forget(self) -> None:
        """Start without known words: their ids of either kind, and those that the second tokenizer changes."""
        self.first_ids: dict[str, bytes] = {}
        self.second_ids: dict[str, bytes] = {}
        self.changed: set[str] = set()
        self.known_chars = 0

    def learn(self, words: list[str]) -> None:
        """Encode words that start with a space.

        All of them are encoded as one text and told apart by their sizes. A word
        that ends in white space, as only a text's last can, would not stay apart.
        """
        apart = [word for word in words if word[-1].isspace()]
        joined = [word for word in words if not word[-1].isspace()]
        if joined and not self._learn_text(joined):
            apart = words
        for word in apart:
            if not self._learn_text([word]):
                self.changed.add(word)
                self.first_ids[word] = self.second_ids[word] = b""
        self.known_chars += sum(map(len, words))

    def _learn_text(self, words: list[str]) -> bool:
        """Encode the words as one text; False if the second tokenizer changes its bytes."""
        text = "".join(words)
        second = self.second.encode(text[1:]) or self.lone_space
        if b"".join([self.second_bytes[i] for i in second]) != text.encode():
            return False
        ends = np.cumsum([len(word.encode()) for word in words])
        kinds = (
            (self.first.encode_ordinary(text), self.first_sizes, self.first_ids),
            (second, self.second_sizes, self.second_ids),
        )
        for numbers, sizes, ids in kinds:
            numbers = np.array(numbers, "u4")
            stops = np.searchsorted(np.cumsum(sizes[numbers]), ends, "right") * 4
            content = numbers.tobytes()
            starts = [0, *stops.tolist()]
            ids.update({word: content[start:stop] for word, start, stop in zip(words, starts, starts[1:])})
        return True

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of a text that starts with a space; None if the second tokenizer changes its bytes."""
        if self.known_chars > KNOWN_CHARS:
            self.forget()
        words = WORD.findall(text)
        if new := set(words).difference(self.first_ids):
            self.learn(list(new))
        if self.changed and not self.changed.isdisjoint(words):
            return None
        return tuple(np.frombuffer(b"".join(map(ids.__getitem__, words)), "u4") for ids in (self.first_ids, self.second_ids))


@lru_cache(maxsize=2)
def token_pair(first: bytes, second: bytes) -> TokenPair:
    return TokenPair(first, second)


@dataclass(frozen=True)
class Open:
    """Tokens of an unfinished group: ids and byte sizes of either kind."""

    a: np.ndarray
    a_sizes: np.ndarray
    b: np.ndarray
    b_sizes: np.ndarray

    def __add__(self, other: Open) -> Open:
        pairs = ((self.a, other.a), (self.a_sizes, other.a_sizes), (self.b, other.b), (self.b_sizes, other.b_sizes))
        return Open(*[np.concatenate(pair) for pair in pairs])


@dataclass(frozen=True)
class Links:
    """Distinct linked id pairs as ``a << 32 | b`` in ascending order, and how often each occurs."""

    codes: np.ndarray
    times: np.ndarray

    def __add__(self, other: Links) -> Links:
        codes, place = np.unique(np.concatenate([self.codes, other.codes]), return_inverse=True)
        times = np.bincount(place, np.concatenate([self.times, other.times]), len(codes))
        return Links(codes, times.astype(np.int64))

    def pack(self) -> bytes:
        steps = np.diff(self.codes, prepend=np.uint64(0)).astype("<u8")
        columns = [np.ascontiguousarray(x.view(np.uint8).reshape(-1, 8).T) for x in (steps, self.times.astype("<u8"))]
        return zstandard.compress(b"".join(c.tobytes() for c in columns), 1)

    @staticmethod
    def unpack(content: bytes) -> Links:
        columns = np.frombuffer(zstandard.decompress(content), np.uint8).reshape(2, 8, -1)
        steps, times = (np.ascontiguousarray(c.T).view("<u8").ravel() for c in columns)
        return Links(np.cumsum(steps, dtype=np.uint64), times.astype(np.int64))


@dataclass(frozen=True)
class Groups:
    """Closed groups: their text (``a1,a2|b1;`` each), their tokens of either kind, their number and their links."""

    text: bytes
    n_a: int
    n_b: int
    n: int
    links: Links

    def __add__(self, other: Groups) -> Groups:
        if not self.n or not other.n:
            return self if self.n else other
        return Groups(
            self.text + other.text,
            self.n_a + other.n_a,
            self.n_b + other.n_b,
            self.n + other.n,
            self.links + other.links,
        )


NO_TOKENS = Open(*[np.empty(0, np.int64)] * 4)
NO_GROUPS = Groups(b"", 0, 0, 0, Links(np.empty(0, np.uint64), np.empty(0, np.int64)))


@dataclass(frozen=True)
class Fragment:
    """Tokens that end within a byte range.

    ``head`` closes at the first common end. Without a common end all tokens are
    in ``head`` and ``closed`` is false.
    """

    head: Open
    closed: bool = False
    groups: Groups = NO_GROUPS
    tail: Open = NO_TOKENS

    def __add__(self, other: Fragment) -> Fragment:
        if not self.closed:
            return Fragment(self.head + other.head, other.closed, other.groups, other.tail)
        if not other.closed:
            return Fragment(self.head, True, self.groups, self.tail + other.head)
        return Fragment(self.head, True, self.groups + close_groups(self.tail + other.head) + other.groups, other.tail)


@lru_cache(maxsize=5)
def _decimals(digits: int) -> tuple[np.ndarray, np.ndarray]:
    """Decimal digits of all numbers with up to ``digits`` digits, left-aligned with a free column, and their counts."""
    texts = np.arange(10**digits).astype(f"S{digits + 1}")
    letters = texts.view(np.uint8).reshape(len(texts), -1)
    return letters, (letters > 0).sum(1)


def _groups_text(a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> bytes:
    """``a1,a2|b1;`` for each group, from the ids and the counts per group."""
    a_ends, b_ends = np.cumsum(a_counts), np.cumsum(b_counts)
    ids = np.empty(len(a) + len(b), np.int64)
    ids[np.arange(len(a)) + np.repeat(b_ends - b_counts, a_counts)] = a
    ids[np.arange(len(b)) + np.repeat(a_ends, b_counts)] = b
    marks = np.full(len(ids), ord(","), np.uint8)
    marks[a_ends + b_ends - b_counts - 1] = ord("|")
    marks[a_ends + b_ends - 1] = ord(";")
    letters, counts = _decimals(len(str(ids.max())))
    rows, counts = letters[ids], counts[ids]
    rows[np.arange(len(ids)), counts] = marks
    return rows[np.arange(rows.shape[1]) <= counts[:, None]].tobytes()


def close_groups(tokens: Open) -> Groups:
    """The groups in a run of tokens where both kinds start and end together."""
    if not len(tokens.a):
        return NO_GROUPS
    a_ends, b_ends = np.cumsum(tokens.a_sizes), np.cumsum(tokens.b_sizes)
    ends = np.union1d(a_ends, b_ends)
    in_a, in_b = np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)
    both = (a_ends[in_a] == ends) & (b_ends[in_b] == ends)
    text = _groups_text(tokens.a, tokens.b, np.diff(in_a[both], prepend=-1), np.diff(in_b[both], prepend=-1))
    # Between two neighbouring ends lies one token of either kind, and every overlap is such a stretch.
    codes = tokens.a[in_a].astype(np.uint64) << np.uint64(32) | tokens.b[in_b].astype(np.uint64)
    links = Links(*np.unique(codes, return_counts=True))
    return Groups(text, len(tokens.a), len(tokens.b), int(both.sum()), links)


def fragments(tokens: Open, range_bytes: int = RANGE_BYTES) -> list[Fragment]:
    """Fragments of the byte ranges that a run of tokens covers."""
    a_ends, b_ends = np.cumsum(tokens.a_sizes), np.cumsum(tokens.b_sizes)
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)

    def between(start: int, stop: int) -> Open:
        """Tokens that end after ``start`` and not after ``stop``."""
        a = slice(*np.searchsorted(a_ends, [start, stop], "right"))
        b = slice(*np.searchsorted(b_ends, [start, stop], "right"))
        return Open(tokens.a[a], tokens.a_sizes[a], tokens.b[b], tokens.b_sizes[b])

    found, total = [], int(a_ends[-1])
    for start in range(0, total, range_bytes):
        stop = min(start + range_bytes, total)
        inner = common[slice(*np.searchsorted(common, [start, stop], "right"))]
        if len(inner):
            first, last = int(inner[0]), int(inner[-1])
            found.append(Fragment(between(start, first), True, close_groups(between(first, last)), between(last, stop)))
        else:
            found.append(Fragment(between(start, stop)))
    return found


def join_fragments(parts: list[Fragment]) -> Fragment:
    """Join neighbouring fragments pairwise until one is left."""
    while len(parts) > 1:
        parts = [reduce(Fragment.__add__, parts[i : i + 2]) for i in range(0, len(parts), 2)]
    return parts[0]


def read_fragment(pair: TokenPair, text: str) -> Fragment | None:
    """Fragment of a text that starts with a space; None if the second tokenizer changes its bytes."""
    encoded = pair.encode(text)
    if encoded is None:
        return None
    a, b = encoded
    return join_fragments(fragments(Open(a, pair.first_sizes[a], b, pair.second_sizes[b])))


def cut_parts(text: str, part_chars: int) -> list[str]:
    """Cut a text, after adding a space before it, at spaces that no token spans."""
    text, parts, start = " " + text, [], 0
    place = re.compile(r"(?<=\S) ")
    while found := place.search(text, start + part_chars):
        parts.append(text[start : found.start()])
        start = found.start()
    return [*parts, text[start:]]


def _aligned_rows(documents: Iterable[tuple[object, Fragment | None, int]], key_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Rows of finished documents, given with their sizes, and a number for each run of them."""
    number, held, rows = TaskContext.get().partitionId() << 32, 0, []

    def batch() -> pa.RecordBatch:
        ids, *columns = zip(*rows)
        names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "slice", "links"]
        return pa.RecordBatch.from_arrays([pa.array(ids, key_type), *map(pa.array, columns)], names)

    for doc_id, fragment, size in documents:
        groups = NO_GROUPS if fragment is None else close_groups(fragment.head) + fragment.groups
        digest = hashlib.sha256(groups.text[:-1]).hexdigest() if groups.n else ""
        links = groups.links
        if held and held + size > COUNTED_BYTES:
            number, held = number + 1, 0
        held += size
        rows.append((doc_id, groups.n_a, groups.n_b, groups.n, int(links.times.sum()), digest, number, links.pack()))
        if len(rows) == 1000:
            yield batch()
            rows = []
    if rows:
        yield batch()


def _align_texts(docs: DataFrame, first: bytes, second: bytes) -> DataFrame:
    """Align documents that a task reads whole."""

    def run(batches):
        pair = token_pair(first, second)
        key_type = None

        def documents():
            nonlocal key_type
            for part in text_slices(batches):
                key_type = part.schema.field("doc_id").type
                for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    yield doc_id, read_fragment(pair, " " + text) if text else None, len(text)

        yield from _aligned_rows(documents(), key_type)

    return docs.mapInArrow(run, ALIGNED.format(key=docs.schema["doc_id"].dataType.simpleString()))


def _align_long_texts(docs: DataFrame, first: bytes, second: bytes, part_chars: int) -> DataFrame:
    """Align documents whose parts are read by different tasks and joined in levels."""
    key = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                parts = cut_parts(batch.column("text")[row].as_py(), part_chars)
                copies = batch.select(["doc_id", "row"]).take(pa.array([row] * len(parts)))
                numbers = pa.array(range(len(parts)), pa.int64())
                yield copies.append_column("part", numbers).append_column("text", pa.array(parts))

    def read(batches):
        pair = token_pair(first, second)
        for batch in batches:
            found = [pickle.dumps(read_fragment(pair, text)) for text in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("fragment", pa.array(found, pa.binary()))

    def join(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        parts = [pickle.loads(content) for content in table.column("fragment").to_pylist()]
        joined = None if any(part is None for part in parts) else join_fragments(parts)
        first_row = table.slice(0, 1).select(["doc_id", "row"])
        part = pa.array([table.column("part")[0].as_py() // FAN_IN], pa.int64())
        return first_row.append_column("part", part).append_column("fragment", pa.array([pickle.dumps(joined)], pa.binary()))

    def finish(batches):
        key_type = None

        def documents():
            nonlocal key_type
            for batch in batches:
                key_type = batch.schema.field("doc_id").type
                for doc_id, content in zip(batch.column("doc_id").to_pylist(), batch.column("fragment").to_pylist()):
                    yield doc_id, pickle.loads(content), part_chars

        yield from _aligned_rows(documents(), key_type)

    # Parts find their document again by a row number, as ids may repeat.
    parts = docs.withColumn("row", F.monotonically_increasing_id()).mapInArrow(cut, f"doc_id {key}, row bigint, part bigint, text string")
    read_parts = materialize(parts).repartition("row", "part").mapInArrow(read, f"doc_id {key}, row bigint, part bigint, fragment binary")
    for _ in range(LEVELS):
        groups = read_parts.groupBy("row", F.floor(F.col("part") / FAN_IN))
        read_parts = groups.applyInArrow(join, read_parts.schema)
    return read_parts.mapInArrow(finish, ALIGNED.format(key=key))


def align(docs: DataFrame, first: bytes, second: bytes, part_chars: int = PART_CHARS) -> DataFrame:
    """Align each text of ``docs`` (``doc_id``, ``text``) under two tokenizers.

    ``first`` is the content of a byte-level BPE file, ``second`` that of a
    sentencepiece model. A space is put before each text. Returns per document the
    numbers of tokens (``n_a``, ``n_b``), groups and links, and a digest of the ids
    in groups. An id pair's count is how many documents hold it linked: ``n_best``
    are the links whose pair has the highest count for its first id, ties included,
    and ``count_sum`` adds up the counts of all links.

    A text that is null or empty, or that the second tokenizer changes, has no
    tokens: its numbers are 0 and its digest is empty. Repeated rows each count as
    a document. An empty table gives an empty one. Other columns are dropped.
    Texts of more than ``part_chars`` characters are read in parts by several tasks.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.length("text") > part_chars
    aligned = _align_texts(texts.filter(~is_long), first, second)
    aligned = materialize(aligned.unionByName(_align_long_texts(texts.filter(is_long), first, second, part_chars)))

    def count(batches):
        """Documents of each run that hold a pair."""
        number, held = None, []

        def counted() -> pa.RecordBatch:
            codes, documents = np.unique(np.concatenate(held), return_counts=True)
            columns = [np.full(len(codes), number), codes.astype(np.int64), documents]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["slice", "code", "documents"])

        for batch in batches:
            for of_row, links in zip(batch.column("slice").to_pylist(), batch.column("links").to_pylist()):
                if of_row != number and held:
                    yield counted()
                    held = []
                number = of_row
                held.append(Links.unpack(links).codes)
        if held:
            yield counted()

    in_slices = aligned.select("slice", "links").mapInArrow(count, "slice bigint, code bigint, documents bigint")
    counts = in_slices.groupBy("code").agg(F.sum("documents").alias("count"))
    first_id = F.shiftright("code", 32)
    best = counts.groupBy(first_id.alias("first_id")).agg(F.max("count").alias("best"))
    counts = counts.withColumn("first_id", first_id).join(best, "first_id")
    found = in_slices.join(counts, "code").select("slice", "code", "count", (F.col("count") == F.col("best")).alias("is_best"))

    def look_up(documents: pa.Table, pairs: pa.Table) -> pa.Table:
        codes = pairs.column("code").to_numpy().astype(np.uint64)
        order = np.argsort(codes)
        codes, count = codes[order], pairs.column("count").to_numpy()[order]
        is_best = pairs.column("is_best").to_numpy()[order]
        n_best, count_sum = [], []
        for content in documents.column("links").to_pylist():
            links = Links.unpack(content)
            at = np.searchsorted(codes, links.codes)
            n_best.append(int(links.times[is_best[at]].sum()))
            count_sum.append(int((links.times * count[at]).sum()))
        kept = documents.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
        kept = kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))
        return kept.append_column("groups_sha256", documents.column("groups_sha256"))

    key = aligned.schema["doc_id"].dataType.simpleString()
    return aligned.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(look_up, RESULT.format(key=key))
