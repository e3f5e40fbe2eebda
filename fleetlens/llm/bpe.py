"""Byte-level BPE encoding and decoding of whole texts.

Each match of the split pattern is encoded by itself. For a short one, a plain
list of the pairs' ranks is searched before each merge. For a long one, a segment
tree over its byte positions holds the rank of the pair that starts at each live
position, so the leftmost pair of lowest rank is the root, and a merge changes
three leaves. Tasks remember matches they have encoded.
"""

from __future__ import annotations

import base64
import functools
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: How a text is split before encoding: contractions, words, numbers, other characters and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Matches that a task remembers at once; the store starts anew beyond that.
REMEMBERED = 300_000

#: Bytes up to which searching a list costs less than keeping a tree.
SHORT = 64

_NO_PAIR = 1 << 62


def merge_pieces(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of ``data``: merge the leftmost adjacent pair of lowest rank until no pair has a rank."""
    if data in ranks:
        return [ranks[data]]
    return _merge_short(data, ranks) if len(data) <= SHORT else _merge_long(data, ranks)


def _merge_short(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    rank_of = ranks.get
    starts = list(range(len(data) + 1))  # of the pieces, and the end
    pairs = [rank_of(data[i : i + 2], _NO_PAIR) for i in range(len(data) - 1)]
    while pairs and (least := min(pairs)) != _NO_PAIR:
        i = pairs.index(least)
        del pairs[i], starts[i + 1]
        if i < len(pairs):
            pairs[i] = rank_of(data[starts[i] : starts[i + 2]], _NO_PAIR)
        if i:
            pairs[i - 1] = rank_of(data[starts[i - 1] : starts[i + 1]], _NO_PAIR)
    return [ranks[data[start:end]] for start, end in zip(starts, starts[1:])]


def _merge_long(data: bytes, ranks: dict[bytes, int]) -> list[int]:
    n = len(data)
    size = 1 << (n - 1).bit_length()
    after, before = list(range(1, n + 2)), list(range(-1, n))  # live neighbours of each position
    rank_of = ranks.get
    tree = [_NO_PAIR] * (2 * size)
    for i in range(n - 1):
        rank = rank_of(data[i : i + 2])
        if rank is not None:
            tree[size + i] = rank << 32 | i
    for k in range(size - 1, 0, -1):
        a, b = tree[2 * k], tree[2 * k + 1]
        tree[k] = a if a < b else b
    while (least := tree[1]) != _NO_PAIR:
        left = least & 0xFFFFFFFF
        right = after[left]
        end = after[left] = after[right]
        before[end] = left
        changed = [(right, _NO_PAIR)]
        for i in (left, before[left]):
            if i >= 0:
                rank = rank_of(data[i : after[after[i]]]) if after[i] < n else None
                changed.append((i, _NO_PAIR if rank is None else rank << 32 | i))
        for i, value in changed:
            k = size + i
            while tree[k] != value:
                tree[k] = value
                if k == 1:
                    break
                other = tree[k ^ 1]
                if other < value:
                    value = other
                k >>= 1
    ids, i = [], 0
    while i < n:
        ids.append(ranks[data[i : after[i]]])
        i = after[i]
    return ids


def load_ranks(lines: list[str]) -> dict[bytes, int]:
    """Ranks by token bytes, from the lines of a rank file: a token in base64, then its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class _Encoder(dict):
    """Packed ids by match."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.matches = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, match: str) -> bytes:
        packed = array("i", merge_pieces(match.encode(), self.ranks)).tobytes()
        if len(match) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[match] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, self.matches(text or "")))


@functools.lru_cache(maxsize=2)
def _encoder(lines: tuple[str, ...]) -> _Encoder:
    return _Encoder(load_ranks(lines))


def _rank_lines(docs: DataFrame, ranks_path: str):
    """The rank file, of a few megabytes whatever the corpus, on every executor."""
    lines = tuple(row.value for row in docs.sparkSession.read.text(ranks_path).collect())
    return docs.sparkSession.sparkContext.broadcast(lines)


def encode(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``; none for null or empty text.

    ``ranks_path`` names a rank file. No special tokens are recognised. Other
    columns pass through; an input column ``ids`` is replaced.
    """
    docs = docs.drop("ids")
    lines = _rank_lines(docs, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(lines.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                packed = [encoder.encode(text.as_py()) for text in batch.column("text")]
                ends = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType()))]))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that ``ids`` stand for; null ids give none."""
    encoded = encoded.drop("decoded")
    lines = _rank_lines(encoded, ranks_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in _encoder(lines.value).ranks.items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, ids.values.to_numpy().tolist())) if ids.is_valid else b"" for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, T.StructField("decoded", T.BinaryType())]))


def encoding_report(docs: DataFrame, ranks_path: str) -> DataFrame:
    """One row per document: its number of tokens, and SHA-256 of its ids and of the text decoded from them."""
    encoded = encode(docs.select("doc_id", "text"), ranks_path).select(
        "doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256")
    )
    return decode(encoded, ranks_path).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def default_ranks() -> str:
    """The rank file for many languages in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
