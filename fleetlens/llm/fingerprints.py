"""Near copies by fingerprint: texts whose SimHash differs in few bits.

Two fingerprints at most four bits apart have a value between them that differs
from each in at most two. So every fingerprint stands for all values within half
the radius, and those that share a value are near copies.

A fingerprint has 2,081 such values, too many to send. What travels is the
fingerprint itself, once to every bucket in which some of its values lie; a
bucket holds the values that begin with the same bits. Its task lists them,
sorts them and links the fingerprints that meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.components import components
from fleetlens.llm.text import lookup, stored
from fleetlens.llm.wordhash import SMALL_CHUNK, chunks, split_words

BITS, SEED = 64, 42
#: Fingerprints that begin alike, on average, and values that a task lists at once.
BUCKET_FINGERPRINTS, LISTED = 1000, 4_000_000


def simhash(texts: pa.Array, width: int) -> np.ndarray:
    """The fingerprint of each text: a bit is set if it is in over half the hashes of its shingles.

    Shingles are ``width`` words, A-Z lower-cased, with one space between
    them, and count as often as they occur. A text of fewer words is one
    shingle; one without words has the fingerprint 0.
    """
    words, starts = split_words(texts, lower=True)
    out = np.zeros(len(starts) - 1, np.uint64)
    count = np.diff(starts)
    if not len(words):
        return out
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())), " ")[0].as_buffer().to_pybytes()
    ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
    begins = np.concatenate([[0], ends[:-1]])
    shingles = np.where(count == 0, 0, np.maximum(count - width + 1, 1))
    upto = np.cumsum(shingles)
    first = np.repeat(starts[:-1] - (upto - shingles), shingles) + np.arange(upto[-1])
    last = first + np.repeat(np.minimum(count, width), shingles) - 1
    places = zip(begins[first].tolist(), (ends[last] - 1).tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places), np.uint64, len(first))
    full = np.flatnonzero(shingles)
    at = (upto - shingles)[full]
    for bit in range(BITS):
        votes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(1), at)
        out[full] |= (2 * votes > shingles[full]).astype(np.uint64) << np.uint64(bit)
    return out


def _flips(bits: int, most: int) -> np.ndarray:
    """All masks of ``bits`` bits of which at most ``most`` (0 to 2) are set."""
    one = np.uint64(1) << np.arange(bits, dtype=np.uint64)
    masks = [np.zeros(1, np.uint64)]
    if most >= 1:
        masks.append(one)
    if most == 2:
        i, j = np.triu_indices(bits, 1)
        masks.append(one[i] | one[j])
    return np.concatenate(masks)


def _left(fingerprints: np.ndarray, bucket: int, bits: int, radius: int) -> np.ndarray:
    """How many of the remaining bits may still differ for a value in ``bucket``; below 0 there is none."""
    top = fingerprints >> np.uint64(BITS - bits) if bits else np.zeros_like(fingerprints)
    return radius - np.bitwise_count(top ^ np.uint64(bucket)).astype(np.int64)


def meetings(fingerprints: np.ndarray, bucket: int, bits: int, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in ``fingerprints`` that connect all those sharing a value whose first ``bits`` bits are ``bucket``."""
    left = _left(fingerprints, bucket, bits, radius)
    rest = BITS - bits
    if (1 + rest + rest * (rest - 1) // 2) * len(left) > LISTED and bits < BITS and len(left) > 1:  # halves share no value
        for half in (2 * bucket, 2 * bucket + 1):
            inside = np.flatnonzero(_left(fingerprints, half, bits + 1, radius) >= 0)
            for a, b in meetings(fingerprints[inside], half, bits + 1, radius):
                yield inside[a], inside[b]
        return
    low = fingerprints & np.uint64((1 << rest) - 1)
    values, owner = [], []
    for most in range(radius + 1):
        own = np.flatnonzero(left == most)
        masks = _flips(rest, most)
        values.append((low[own, None] ^ masks).ravel())
        owner.append(np.repeat(own, len(masks)))
    values, owner = np.concatenate(values), np.concatenate(owner)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    same = np.flatnonzero(values[1:] == values[:-1])
    pairs = np.unique(owner[same] * len(left) + owner[same + 1])
    yield pairs // len(left), pairs % len(left)


def _spanning(pairs: list[tuple[np.ndarray, np.ndarray]], size: int) -> np.ndarray:
    """The smallest position that ``pairs`` connect each position with."""
    root = np.arange(size)
    if pairs:
        a, b = (np.concatenate(side) for side in zip(*pairs, strict=True))
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            while (root != root[root]).any():
                root = root[root]
    return root


def near_fingerprints(known: DataFrame, distance: int = 4) -> DataFrame:
    """``a`` and ``b``, links that connect all fingerprints at most ``distance`` bits apart, directly or through others.

    ``known`` has one row per ``fingerprint`` (bigint); ``distance`` is 0, 2 or 4.
    """
    if distance not in (0, 2, 4):
        raise ValueError(f"distance must be 0, 2 or 4, not {distance}")
    radius = distance // 2
    bits = max(1, math.ceil(math.log2(known.count() / BUCKET_FINGERPRINTS + 1)))
    masks = F.array(*(F.lit(int(mask)) for mask in _flips(bits, radius)))
    top = F.shiftrightunsigned("fingerprint", BITS - bits)
    sent = known.select("fingerprint", F.explode(F.transform(masks, lambda mask: top.bitwiseXOR(mask))).alias("bucket"))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        fingerprints = np.sort(rows["fingerprint"].to_numpy().view(np.uint64))
        root = _spanning(list(meetings(fingerprints, int(rows["bucket"].iloc[0]), bits, radius)), len(fingerprints))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": fingerprints[linked].view(np.int64), "b": fingerprints[root[linked]].view(np.int64)})

    return sent.groupBy("bucket").applyInPandas(link, "a bigint, b bigint")


def fingerprint_groups(docs: DataFrame, width: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row of ``docs``.

    Documents are linked when their fingerprints (see ``simhash``) differ in at
    most ``distance`` bits; ``component_id`` is the smallest ``doc_id`` that
    links lead to. Null and empty texts have the fingerprint 0 and are linked
    with each other. Rows with a null ``doc_id`` take part, but give a group
    its name only if it has no other. Repeated rows are kept. Other columns
    are left out.
    """
    spark, kind = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=SMALL_CHUNK):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(simhash(batch.column("text"), width).view(np.int64))], ["doc_id", "fingerprint"])

    found = stored(docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, fingerprint bigint"), spark, "fingerprints")
    known = stored(found.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), spark, "distinct-fingerprints")
    groups = components(near_fingerprints(known.select("fingerprint"), distance), "near-fingerprints")
    named = known.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    names = stored(named.join(lowest, "component").select("fingerprint", "n", "component_id"), spark, "fingerprint-groups")
    return lookup(found, names, "fingerprint").select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
