"""Byte-level BPE encoding and decoding by tree reduction.

Encoded texts form a monoid: the encoding of two joined texts follows from the
two encodings and the text around the seam. ``encode_text`` halves a text until
the parts are small, encodes those, and joins neighbours. A join re-encodes a
window around the seam only. The window grows until it starts and ends where a
word is followed by white space: the split pattern always ends a match there,
so the tokens outside can't change.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskloom.llm.batches import extended, map_texts
from riskloom.llm.vocabularies import encoder, token_sizes

LEAF_CHARS = 4096
LEAF_TOKENS = 4096
FIRST_WINDOW = 64
STABLE_SEAM = re.compile(r"\S(?=[ \n])")


def _last_seam(text: str) -> int:
    """Last position where the split is certain to end a match; 0 if there is none."""
    size = FIRST_WINDOW
    while True:
        start = max(0, len(text) - size)
        found = [m.end() for m in STABLE_SEAM.finditer(text, start)]
        if found or not start:
            return found[-1] if found else 0
        size *= 2


def _first_seam(text: str) -> int:
    """First such position; the text's length if there is none."""
    found = STABLE_SEAM.search(text)
    return found.end() if found else len(text)


def _tokens_for(ids: list[int], n_bytes: int, sizes: list[int]) -> int:
    """How many leading ids make up ``n_bytes``."""
    count = 0
    while n_bytes > 0:
        n_bytes -= sizes[ids[count]]
        count += 1
    return count


def join_encoded(left: str, left_ids: list[int], right: str, right_ids: list[int], vocabulary: bytes) -> list[int]:
    """Ids of ``left + right``, given the ids of both."""
    if not left or not right:
        return left_ids + right_ids
    sizes = token_sizes(vocabulary)
    start, stop = _last_seam(left), _first_seam(right)
    tail, head = left[start:], right[:stop]
    keep_left = len(left_ids) - _tokens_for(left_ids[::-1], len(tail.encode()), sizes)
    skip_right = _tokens_for(right_ids, len(head.encode()), sizes)
    return left_ids[:keep_left] + encoder(vocabulary).encode_ordinary(tail + head) + right_ids[skip_right:]


def encode_text(text: str, vocabulary: bytes, leaf_chars: int = LEAF_CHARS) -> list[int]:
    if len(text) <= leaf_chars:
        return encoder(vocabulary).encode_ordinary(text)
    half = len(text) // 2
    left, right = text[:half], text[half:]
    return join_encoded(
        left, encode_text(left, vocabulary, leaf_chars), right, encode_text(right, vocabulary, leaf_chars), vocabulary
    )


def decode_ids(ids: list[int], vocabulary: bytes, leaf_tokens: int = LEAF_TOKENS) -> bytes:
    if len(ids) <= leaf_tokens:
        return encoder(vocabulary).decode_bytes(ids)
    half = len(ids) // 2
    return decode_ids(ids[:half], vocabulary, leaf_tokens) + decode_ids(ids[half:], vocabulary, leaf_tokens)


def encode(docs: DataFrame, vocabulary: bytes) -> DataFrame:
    """Token ids of every text: ``doc_id``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. One row per input row;
    null and empty texts have no tokens. Special tokens are ordinary text.
    """

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        ids = [np.array(encode_text(t, vocabulary), "<u4") for t in part.column("text").to_pylist()]
        return pa.RecordBatch.from_arrays(
            [
                part.column("doc_id"),
                pa.array([len(i) for i in ids], pa.int64()),
                pa.array([i.tobytes() for i in ids], pa.binary()),
            ],
            ["doc_id", "n_tokens", "ids"],
        )

    return map_texts(docs, work, "doc_id {key}, n_tokens bigint, ids binary")


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """The UTF-8 bytes behind ``ids``; all other columns are kept.

    The result is added as column ``decoded``, replacing one of that name. Null
    ids decode to null.
    """

    def run(batches):
        for batch in batches:
            texts = [
                None if ids is None else decode_ids(np.frombuffer(ids, "<u4").tolist(), vocabulary)
                for ids in batch.column("ids").to_pylist()
            ]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    rows = encoded.drop("decoded")
    return rows.mapInArrow(run, extended(rows.schema, decoded=T.BinaryType()))
