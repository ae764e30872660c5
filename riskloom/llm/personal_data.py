"""Find and redact e-mail addresses, IP addresses, card and phone numbers.

Patterns find well-formed cases; these always count. A character tagger then
adds spans in other formats. It reads overlapping windows, and every character
takes its label from the window in whose middle it lies best. A span of any of
these kinds holds a digit or an ``@``, so windows without either are not decoded.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_texts
from riskloom.llm.span_tagger import KINDS, WINDOW, classify, decode, trained_weights

STRIDE = WINDOW // 2
DECODE_ROWS = 2048
EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_A_DIGIT = re.compile(r"[^0-9]")
TRIGGER = re.compile(r"[0-9@]")

Span = tuple[int, int, int]  # start, kind, end


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed spans, by start and kind."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    if TRIGGER.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(n[-4:]) <= 255 and len(n.lstrip("0")) <= 3 for n in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = NOT_A_DIGIT.sub("", m[0])
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 9 <= len(NOT_A_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _plausible(kind: int, value: str) -> bool:
    number = NOT_A_DIGIT.sub("", value)
    digits = len(number)
    return (
        "@" in value[1:-1] and "." in value,
        value.count(".") == 3 and 4 <= digits <= 12,
        12 <= digits <= 19 and _luhn(number),
        9 <= digits <= 15 and digits < len(value),
    )[kind]


def tagged_spans(texts: list[str], weights: dict[str, np.ndarray]) -> list[list[Span]]:
    """Spans that the tagger finds in each text."""
    windows, places = [], []
    for i, text in enumerate(texts):
        hits = {m.start() // STRIDE for m in TRIGGER.finditer(text)}
        if hits:
            classes = np.concatenate([np.zeros(STRIDE, np.int64), classify(text), np.zeros(WINDOW, np.int64)])
            for w in sorted(hits | {h - 1 for h in hits} | {h + 1 for h in hits}):
                start = (w + 1) * STRIDE - STRIDE // 2
                if 0 <= start and start + WINDOW <= len(classes):
                    windows.append(classes[start : start + WINDOW])
                    places.append((i, start - STRIDE))
    found: list[list[Span]] = [[] for _ in texts]
    if not windows:
        return found
    labels = np.concatenate(
        [decode(np.stack(windows[k : k + DECODE_ROWS]), weights) for k in range(0, len(windows), DECODE_ROWS)]
    )
    middle = slice((WINDOW - STRIDE) // 2, (WINDOW + STRIDE) // 2)
    runs: dict[int, dict[int, np.ndarray]] = {}
    for (i, start), row in zip(places, labels):
        runs.setdefault(i, {})[start + middle.start] = row[middle]
    for i, parts in runs.items():
        text = texts[i]
        tags = np.zeros(len(text) + 2, np.int64)
        for start, row in parts.items():
            low, high = max(0, start), min(len(text), start + STRIDE)
            if low < high:
                tags[low + 1 : high + 1] = row[low - start : high - start]
        edges = np.flatnonzero(np.diff(tags))
        for a, b in zip(edges, edges[1:]):
            if tags[a + 1]:
                value, kind = text[a:b], int(tags[a + 1]) - 1
                a += len(value) - len(value.lstrip())
                b -= len(value) - len(value.rstrip())
                if a < b and _plausible(kind, text[a:b]):
                    found[i].append((int(a), kind, int(b)))
    return found


def all_spans(texts: list[str], weights: dict[str, np.ndarray]) -> list[tuple[list[Span], list[Span]]]:
    """For each text its well-formed spans, and these with those that the tagger adds."""
    both = []
    for base, more in zip(map(pattern_spans, texts), tagged_spans(texts, weights)):
        added = [s for s in more if all(s[2] <= b[0] or b[2] <= s[0] for b in base)]
        both.append((base, sorted(base + added)))
    return both


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the spans of every text as ``kind:start:end``, comma-joined.

    Positions count code points, the end is exclusive. ``base`` has the
    well-formed spans, ``spans`` all. One row per input row; null and empty texts
    have none.
    """
    weights = trained_weights()

    def work(part: pa.RecordBatch) -> pa.RecordBatch:
        both = all_spans(part.column("text").to_pylist(), weights)
        join = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)
        counts = [pa.array([sum(s[1] == k for s in base) for base, _ in both], pa.int64()) for k in range(len(KINDS))]
        texts = [pa.array([join(b[n]) for b in both], pa.string()) for n in range(2)]
        return pa.RecordBatch.from_arrays([part.column("doc_id"), *counts, *texts], ["doc_id", *(f"n_{k}" for k in KINDS), "base", "spans"])

    return map_texts(docs, work, "doc_id {key}, " + "".join(f"n_{k} bigint, " for k in KINDS) + "base string, spans string")


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind, such as ``[EMAIL]``.

    All rows and other columns stay; null texts stay null.
    """
    weights = trained_weights()

    def clean(column: pd.Series) -> pd.Series:
        texts = column.fillna("").tolist()
        for i, (_, spans) in enumerate(all_spans(texts, weights)):
            parts, at = [], 0
            for start, kind, end in spans:
                if start >= at:
                    parts += [texts[i][at:start], f"[{KINDS[kind].upper()}]"]
                at = max(at, end)
            texts[i] = "".join([*parts, texts[i][at:]])
        return pd.Series(texts, dtype=object).where(column.notna().to_numpy(), None)

    return docs.withColumn("text", F.pandas_udf(clean, "string")("text"))
