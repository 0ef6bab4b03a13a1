"""Byte-level byte-pair encoding and decoding with the merges of a tokenizer file.

A segment tree over the ranks of neighbouring pairs finds the next merge of a
piece of text: its root is the lowest rank, and of equal ranks the leftmost.  A
merge changes three leaves, so it costs logarithmic time, until no pair can merge.
The trees of many pieces are rows of one array and take their next merge together.

Token ids are kept as little-endian unsigned 32-bit integers in a binary column,
the form in which training reads them.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cooccur.llm.batches import text_runs, with_fields

#: How byte-level tokenizers cut text before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NO_MERGE = np.iinfo(np.int64).max
PAIR = 1 << 20
ROWS = 1 << 14
CACHED_PIECES = 400_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in tokenizer files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    symbols = {b: chr(b) for b in plain}
    return [symbols.setdefault(b, chr(0x100 + len(symbols) - len(plain))) for b in range(256)]


@dataclass
class Vocabulary:
    """Tokens and merges of one file.

    ``pairs`` holds ``left * PAIR + right`` in ascending order, ``ranks`` the
    place of that pair among all merges, and ``merged`` the id that each rank gives.
    """

    tokens: list[bytes]
    bytes_to_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    special: dict[str, int]

    @cached_property
    def cut(self) -> regex.Pattern:
        return regex.compile(PIECES)

    @cached_property
    def split_special(self) -> regex.Pattern | None:
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        return regex.compile(f"({'|'.join(names)})") if names else None

    @cached_property
    def cache(self) -> dict[str, bytes]:
        return {name: int(k).to_bytes(4, "little") for name, k in self.special.items()}

    def __getstate__(self) -> dict:
        names = ("tokens", "bytes_to_ids", "pairs", "ranks", "merged", "special")
        return {name: getattr(self, name) for name in names}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer file with a byte-level BPE model, as the tokenizers library writes it."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model = content["model"]
    if model["type"] != "BPE" or content["pre_tokenizer"]["type"] != "ByteLevel" or content["normalizer"]:
        raise ValueError(f"{path} holds no plain byte-level BPE tokenizer")
    ids, symbols = model["vocab"], byte_symbols()
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    back = {symbol: b for b, symbol in enumerate(symbols)}
    tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, k in ids.items():
        tokens[k] = bytes(back[c] for c in token)
    for token, k in special.items():
        tokens[k] = token.encode()
    merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
    pairs = np.array([ids[a] * PAIR + ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        tokens,
        np.array([ids[s] for s in symbols], np.int64),
        np.append(pairs[order], NO_MERGE),
        order.astype(np.int64),
        np.array([ids[a + b] for a, b in merges], np.int64),
        special,
    )


def pair_ranks(vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The rank of each pair, ``NO_MERGE`` where it is no merge; ids below 0 never merge."""
    key = np.where((left >= 0) & (right >= 0), left * PAIR + right, -1)
    place = np.searchsorted(vocabulary.pairs, key)
    found = vocabulary.pairs[place] == key
    ranks = np.full(len(key), NO_MERGE)
    ranks[found] = vocabulary.ranks[place[found]]
    return ranks


def merge_rows(vocabulary: Vocabulary, pieces: list[bytes], width: int) -> list[bytes]:
    """Encode pieces of up to ``width`` bytes, a power of two, all at once."""
    n = len(pieces)
    length = np.fromiter(map(len, pieces), np.int64, n)
    stride = width + 1  # one place more, so that every symbol has a right neighbour
    symbol = np.full((n, stride), -1, np.int64)
    symbol[np.arange(stride) < length[:, None]] = vocabulary.bytes_to_ids[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    symbol = symbol.ravel()
    place = np.arange(width)
    after = np.tile(np.arange(1, stride + 1), n)
    before = np.tile(np.arange(-1, width), n)
    tree = np.full((n, 2 * width), NO_MERGE)
    grid = symbol.reshape(n, stride)
    ranks = pair_ranks(vocabulary, grid[:, :-1].ravel(), grid[:, 1:].ravel()).reshape(n, width)
    tree[:, width:] = np.where(ranks < NO_MERGE, ranks * width + place, NO_MERGE)
    level = width
    while level > 1:
        tree[:, level // 2 : level] = np.minimum(
            tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2]
        )
        level //= 2
    tree = tree.ravel()
    rows = np.arange(n)
    while len(rows := rows[tree[rows * 2 * width + 1] < NO_MERGE]):
        rank, at = np.divmod(tree[rows * 2 * width + 1], width)
        line = rows * stride
        gone = after[line + at]
        right = after[line + gone]
        left = before[line + at]
        symbol[line + at] = vocabulary.merged[rank]
        symbol[line + gone] = -1
        after[line + at] = right
        inside = right < stride
        before[(line + right)[inside]] = at[inside]
        own = symbol[line + at]
        follower = np.where(inside, symbol[line + np.minimum(right, width)], -1)
        leader = np.where(left >= 0, symbol[line + np.maximum(left, 0)], -1)
        new = pair_ranks(vocabulary, np.concatenate([own, leader]), np.concatenate([follower, own]))
        where = np.concatenate([at, np.maximum(left, 0)])
        leaf = np.where(new < NO_MERGE, new * width + where, NO_MERGE)
        root = rows * 2 * width
        tree[root + width + np.minimum(gone, width - 1)] = NO_MERGE
        first = left >= 0
        tree[(root + width + left)[first]] = leaf[len(rows) :][first]
        tree[root + width + at] = leaf[: len(rows)]
        node = np.concatenate([at, np.maximum(left, 0), np.minimum(gone, width - 1)]) + width
        root = np.tile(root, 3)
        while node[0] > 1:
            node >>= 1
            below = root + 2 * node
            tree[root + node] = np.minimum(tree[below], tree[below + 1])
    grid = symbol.reshape(n, stride)
    kept = grid >= 0
    data = grid[kept].astype("<u4").tobytes()
    ends = (4 * np.cumsum(kept.sum(1))).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def encode_pieces(vocabulary: Vocabulary, pieces: list[str]) -> dict[str, bytes]:
    """The packed ids of every piece."""
    widths: dict[int, list[str]] = {}
    for piece in pieces:
        size = len(piece.encode())
        widths.setdefault(1 << max(1, (size - 1).bit_length()), []).append(piece)
    found = {}
    for width, group in widths.items():
        step = max(1, ROWS * 16 // width)
        for k in range(0, len(group), step):
            part = group[k : k + step]
            found.update(zip(part, merge_rows(vocabulary, [p.encode() for p in part], width), strict=True))
    return found


def encode_texts(vocabulary: Vocabulary, texts: list[str]) -> list[bytes]:
    """The packed token ids of whole texts; each different piece is merged once while it is cached."""
    if len(vocabulary.cache) > CACHED_PIECES:
        del vocabulary.cache
    cut, special = vocabulary.cut, vocabulary.split_special
    cutup = []
    for text in texts:
        parts = special.split(text) if special else [text]
        pieces = cut.findall(parts[0])
        for name, part in zip(parts[1::2], parts[2::2], strict=True):
            pieces.append(name)
            pieces += cut.findall(part)
        cutup.append(pieces)
    cache = vocabulary.cache
    cache |= encode_pieces(vocabulary, list(set().union(*cutup).difference(cache)))
    return [b"".join(map(cache.__getitem__, pieces)) for pieces in cutup]


def decode_ids(vocabulary: Vocabulary, ids: bytes) -> str:
    tokens = map(vocabulary.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())
    return b"".join(tokens).decode("utf-8", "replace")


def with_token_ids(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``token_ids``, the packed ids of the whole ``text``.

    A null or empty text has no ids.  The names of special tokens inside a text
    become those tokens.  A column named ``token_ids`` is replaced; all others,
    and repeated rows, stay.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([ids for run in text_runs(texts) for ids in encode_texts(shared.value, run)], dtype=object)

    return documents.withColumn("token_ids", encode(F.col("text")))


def decoded(token_ids: Column, documents: DataFrame, vocabulary: Vocabulary) -> Column:
    """The text of packed ids; null ids give an empty text."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for column in batches:
            yield pd.Series([decode_ids(shared.value, ids or b"") for ids in column], dtype=object)

    return decode(token_ids)


def with_tokenized_text(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` with ``token_ids`` as :func:`with_token_ids` gives them, and ``text`` as they decode.

    A null text becomes empty.  Both come from one pass, so that each task keeps the
    vocabulary and its cache once.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("token_ids binary, text string")
    def tokenize(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            ids = [ids for run in text_runs(texts) for ids in encode_texts(shared.value, run)]
            back = [decode_ids(shared.value, own) for own in ids]
            yield pd.DataFrame({"token_ids": ids, "text": back}, dtype=object)

    return with_fields(documents, tokenize, ["token_ids", "text"])


def default_tokenizer_path() -> str:
    """The English byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
