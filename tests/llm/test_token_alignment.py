"""Token groups, links and their counts equal a plain loop over all pairs of tokens."""

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from riskloom.llm import token_alignment
from riskloom.llm.vocabularies import read_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

# Made up for the test.
TEXTS = [
    "The cat sat on the mat, didn't it?  \n  Yes; 12345 times!\t\tReally. ",
    "Zürich's Straße – 東京都に行く。 naïve café ",
    "<s> </s> <|endoftext|> <0x41> ▁x",
    "x",
    " ",
    "  two spaces  ",
    "",
    None,
    "aaaa" * 50 + " " + "漢字" * 40,
    "word " * 300,
    "The cat sat on the mat, didn't it?  \n  Yes; 12345 times!\t\tReally. ",
    "é     end\x00\x1c \x1d",
]


def tokens(text):
    """(id, start byte, end byte) of the tokens of either kind, from the tokenizers' own libraries."""
    first = Tokenizer.from_file(FILES[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    letters = {v: k for k, v in token_alignment_bytes().items()}
    kinds = [
        [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids],
        [
            (i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
            for i, p in ((i, second.id_to_piece(i)) for i in second.encode(text))
        ],
    ]
    if any(b"".join(b for _, b in kind) != (" " + text).encode() for kind in kinds):
        return [], []
    placed = []
    for kind in kinds:
        end, spans = 0, []
        for number, content in kind:
            spans.append((number, end, end + len(content)))
            end += len(content)
        placed.append(spans)
    return placed


def token_alignment_bytes():
    """Byte value to the letter that stands for it in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def plainly_aligned(texts):
    found = []
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        links = [(x, y) for x, s, e in a for y, t, u in b if s < u and t < e]
        cuts = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [
            "|".join(",".join(str(i) for i, _, e in kind if low < e <= high) for kind in (a, b)) for low, high in zip([0, *cuts], cuts)
        ]
        found.append((len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in found for pair in set(links))
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [
        (
            n_a,
            n_b,
            len(groups),
            len(links),
            sum(counts[p] == best[p[0]] for p in links),
            sum(counts[p] for p in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in found
    ]


@pytest.mark.parametrize("part_chars", [20, 1 << 20])
def test_alignment_equals_a_plain_loop(spark, part_chars):
    rows = [(None if i == 3 else i // 2, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slice string").repartition(3)
    got = token_alignment.align(docs, *map(read_vocabulary, FILES), part_chars=part_chars)
    expected = [(row[0], *aligned) for row, aligned in zip(rows, plainly_aligned(TEXTS))]
    assert Counter(tuple(r) for r in got.collect()) == Counter(expected)


def test_alignment_of_an_empty_table(spark):
    got = token_alignment.align(spark.createDataFrame([], "doc_id long, text string"), *map(read_vocabulary, FILES))
    assert got.collect() == []


def test_fragments_join_in_any_order():
    pair = token_alignment.token_pair(*map(read_vocabulary, FILES))
    a, b = pair.encode(" " + TEXTS[0] + TEXTS[1] + TEXTS[8])
    tokens = token_alignment.Open(a, pair.first_sizes[a], b, pair.second_sizes[b])
    whole = token_alignment.close_groups(tokens)
    chance = random.Random(3)
    for size in (1, 2, 5, 64):
        parts = token_alignment.fragments(tokens, size)
        while len(parts) > 1:
            at = chance.randrange(len(parts) - 1)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        groups = token_alignment.close_groups(parts[0].head) + parts[0].groups
        assert groups.text == whole.text and groups.n == whole.n
        assert groups.links.codes.tolist() == whole.links.codes.tolist()
        assert groups.links.times.tolist() == whole.links.times.tolist()
