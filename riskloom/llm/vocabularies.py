"""Load public byte-level BPE vocabularies.

The driver reads a vocabulary file once and sends its bytes with the tasks, so
executors need no copy of the file. Each Python worker builds the encoder once.
"""

from __future__ import annotations

import base64
import json
from functools import lru_cache

import tiktoken

# Split pattern of the vocabularies: contractions, letters, digits, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _byte_letters() -> dict[str, int]:
    """The printable stand-in that JSON vocabularies use for each byte value."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks_from_json(content: bytes) -> dict[bytes, int]:
    spec = json.loads(content)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    letters = _byte_letters()
    ranks = {
        bytes(letters[c] for c in token): number
        for token, number in spec["model"]["vocab"].items()
        if token not in special
    }
    merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in spec["model"]["merges"]]
    ids = [spec["model"]["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError("this vocabulary's ids don't follow the order of its merges")
    return ranks


@lru_cache(maxsize=4)
def encoder(content: bytes) -> tiktoken.Encoding:
    """Encoder for the content of a ``.tiktoken`` rank file or a ``tokenizers`` JSON file."""
    if content.lstrip()[:1] == b"{":
        ranks = _ranks_from_json(content)
    else:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def token_sizes(content: bytes) -> list[int]:
    """Bytes of each token id."""
    coder = encoder(content)
    sizes = [0] * coder.n_vocab
    for token in coder.token_byte_values():
        sizes[coder.encode_single_token(token)] = len(token)
    return sizes
