"""Documents that share most of their word shingles, joined exactly.

Two sets whose Jaccard similarity reaches the threshold differ in few shingles.
The universe of shingles is cut into segments by hash, more of them than the
sets can differ in, so at least one segment is alike in both: equal, or equal
but for one shingle where the segment is also indexed with each one left out.
Documents that meet in a segment are then compared exactly.

Passages that many documents share would make unrelated documents meet. The
universe is therefore cut into more segments than needed, and each document
leaves out as many as were added: those whose shingles are the most frequent.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.llm.components import components
from fleetlens.llm.text import lookup, marked, own_columns, stored
from fleetlens.llm.wordhash import SMALL_CHUNK, chunks, mix, split_words, windows, word_hashes

#: Shingles of one block of a candidate group; larger groups are compared block by block.
BLOCK_SHINGLES = 400_000
#: Slots that shingles are counted in, whatever the size of the input, and how many are counted together.
SLOT_BITS, SLOT_BLOCK = 22, 1 << 16
#: Segments added, as a share of those needed, so that the most frequent ones can be left out.
SPARE_SHARE = 0.5
#: What a segment with few shingles costs, in signatures: unrelated documents meet there.
SMALL_SEGMENT_COST = 1.0


@functools.lru_cache(maxsize=None)
def size_band(number: int) -> tuple[int, int]:
    """Smallest and largest set size of a band; bands grow by a quarter."""
    low = 1 if number == 0 else size_band(number - 1)[1] + 1
    return low, max(low, low * 5 // 4)


@functools.lru_cache(maxsize=None)
def allocation(number: int, percent: int) -> tuple[int, int, int]:
    """``(segments, allowance, spare)`` of a band.

    Similar sets of the band differ in at most ``most`` shingles. A segment of
    allowance 1 must be equal to match, one of allowance 2 may differ in one
    shingle. Allowances that add up to more than ``most`` guarantee a match;
    ``spare`` segments beyond that let a document leave out as many in which
    unrelated documents would meet. The cheaper of both allowances is taken.
    """
    low, high = size_band(number)
    most = (100 - percent) * 2 * high // (100 + percent)
    options = []
    for allowance in (1, 2):
        needed, spare = most // allowance + 1, 0
        if needed > 1:
            for _ in range(4):
                mean = low * percent / 100 / (needed + spare)
                few = (needed + spare) * math.exp(-mean)
                spare = min(math.ceil(few + 3 * math.sqrt(few)), needed)
        segments = needed + spare
        mean = low / segments
        small = 0 if needed == 1 else segments * math.exp(-mean) * (1 + mean + mean * mean / 2)
        signatures = segments if allowance == 1 else segments + high
        options.append((signatures + SMALL_SEGMENT_COST * small, segments, allowance, spare))
    _, segments, allowance, spare = min(options)
    more = math.ceil(SPARE_SHARE * (segments - spare)) if allowance == 1 and segments > 1 else 0
    return segments + more, allowance, spare + more


def bands_of(size: int, percent: int) -> list[int]:
    """The band of ``size``, and all above where a similar larger set can be."""
    number = int(math.log(max(size, 1)) / math.log(1.25))
    while size_band(number)[0] > size:
        number -= 1
    while size_band(number)[1] < size:
        number += 1
    bands = [number]
    while 100 * size >= percent * size_band(bands[-1] + 1)[0]:
        bands.append(bands[-1] + 1)
    return bands


def signatures(shingles: np.ndarray, percent: int, frequency: np.ndarray) -> np.ndarray:
    """Keys that any set at least ``percent`` similar shares one of.

    Similar sets have more than ``spare`` segments in common. Both order them
    alike, by the ``frequency`` of the rarest shingle and then by content, so
    one is left when each set leaves out its ``spare`` most frequent. A set
    with more empty segments than that leaves out none.
    """
    often = frequency[shingles >> np.uint64(64 - SLOT_BITS)]
    keys = []
    for number in bands_of(len(shingles), percent):
        segments, allowance, spare = allocation(number, percent)
        segment = (shingles >> np.uint64(20)) % np.uint64(segments)
        order = np.argsort(segment, kind="stable")
        values, segment = shingles[order], segment[order].astype(np.int64)
        counts = np.bincount(segment, minlength=segments)
        sums = np.zeros(segments, np.uint64)
        full = np.flatnonzero(counts)
        sums[full] = np.add.reduceat(values, np.concatenate([[0], np.cumsum(counts[full])[:-1]]))
        label = mix(np.arange(segments, dtype=np.uint64) + np.uint64(number << 32))
        empty = segments - len(full)
        use = counts > 0 if empty <= spare else np.ones(segments, bool)
        if allowance == 1 and empty < spare:
            rarest = np.minimum.reduceat(often[order], np.concatenate([[0], np.cumsum(counts[full])[:-1]]))
            use[full[np.lexsort((sums[full] + label[full], rarest))[empty - spare :]]] = False
        keys.append(mix(sums + label)[use])
        if allowance == 2:
            keys.append(mix(sums[segment] - values + label[segment])[use[segment]])
    return np.unique(np.concatenate(keys))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's distinct shingles as sorted hashes; a text of fewer words is one shingle, one without words none."""
    words, starts = split_words(texts, lower=True)
    hashes = word_hashes(words)
    runs = windows(hashes, width)
    sets = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= width:
            sets.append(np.unique(runs[a : b - width + 1]))
        else:
            sets.append(windows(hashes[a:b], b - a) if b > a else hashes[:0])
    return sets


def shingle_frequency(docs: DataFrame, width: int) -> np.ndarray:
    """How often the shingles of each slot occur in ``docs``; a slot is the first ``SLOT_BITS`` bits of a shingle.

    Tasks count into tables of fixed size, which are added up block by block.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in chunks(batches, limit=SMALL_CHUNK):
            hashes = word_hashes(split_words(batch.column("text"), lower=True)[0])
            np.add.at(counts, windows(hashes, width) >> np.uint64(64 - SLOT_BITS), 1)
        packed = [zstandard.compress(block.tobytes(), 1) for block in counts.reshape(-1, SLOT_BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(packed)), pa.int32()), pa.array(packed, pa.binary())], ["block", "counts"])

    def add(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, number = np.zeros(SLOT_BLOCK, np.int64), 0
        for batch in blocks:
            for number, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                total += np.frombuffer(zstandard.decompress(packed), np.int64)
        total = np.minimum(total, np.iinfo(np.uint32).max).astype(np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([total.tobytes()], pa.binary())], ["block", "counts"])

    schema = "block int, counts binary"
    frequency = np.zeros(((1 << SLOT_BITS) // SLOT_BLOCK, SLOT_BLOCK), np.uint32)
    for block, counts in docs.select("text").mapInArrow(count, schema).groupBy("block").applyInArrow(add, schema).collect():
        frequency[block] = np.frombuffer(counts, np.uint32)
    return frequency.ravel()


def linked(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which ``percent`` links connect; each set is compared until it has been reached."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(x) for x in sets])
    ends = np.cumsum(sizes)
    seen = np.zeros(int(codes.max()) + 1, bool)
    links, left, reached = [], np.arange(len(sets)), []
    while len(left):
        if not reached:
            reached, left = [int(left[0])], left[1:]
            own = None
        now = reached.pop()
        if own is None or len(own[0]) != len(left):  # gather only what is still to be reached
            own = (left, np.concatenate([codes[ends[i] - sizes[i] : ends[i]] for i in left]) if len(left) else codes[:0])
        if not len(left):
            break
        mine = codes[ends[now] - sizes[now] : ends[now]]
        seen[mine] = True
        common = np.add.reduceat(seen[own[1]].astype(np.int64), np.concatenate([[0], np.cumsum(sizes[left])[:-1]]))
        seen[mine] = False
        near = 100 * common >= percent * (sizes[left] + sizes[now] - common)
        links += [(now, int(i)) for i in left[near]]
        reached += left[near].tolist()
        left = left[~near]
    return links


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    Two documents are linked when the sets of their ``width``-word shingles
    are at least ``percent`` per cent similar (intersection over union, A-Z
    lower-cased). ``component_id`` is the smallest ``doc_id`` that links lead
    to. A text of fewer words is one shingle; without words a document is
    alone. A null ``doc_id`` is the smallest only among nulls. Shingles are
    compared by 64-bit hashes. ``percent`` is at least 1.
    """
    if percent < 1:
        raise ValueError(f"percent must be at least 1, not {percent}")
    spark = docs.sparkSession
    frequency = spark.sparkContext.broadcast(shingle_frequency(docs, width))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in chunks(batches, limit=SMALL_CHUNK):
            sets = shingle_sets(batch.column("text"), width)
            keys, indexed = [], []
            for x in sets:
                key = int(mix(np.array([mix(x).sum() + np.uint64(len(x))], np.uint64)).view(np.int64)[0]) if len(x) else None
                new = key is not None and key not in done
                if new:
                    done.add(key)
                keys.append(key)
                indexed.append(signatures(x, percent, frequency.value) if new else np.zeros(0, np.uint64))
            if len(done) > 1_000_000:
                done.clear()
            ends = np.concatenate([[0], np.cumsum([len(x) for x in indexed])]).astype(np.int32)
            found = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(indexed).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(x) for x in sets], pa.int64()), pa.array(keys, pa.int64()), found],
                ["doc_id", "text_key", "n_shingles", "node", "signatures"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = stored(
        docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).mapInArrow(
            index, f"doc_id {id_type}, text_key bigint, n_shingles bigint, node bigint, signatures array<bigint>"
        ),
        spark,
        "shingle-sets",
    )
    # Documents next to each other under a signature are enough to connect all that share it.
    met = sets.select("node", F.explode("signatures").alias("signature"))
    met = met.withColumn("other", F.lag("node").over(Window.partitionBy("signature").orderBy("node"))).filter("other < node")
    candidates = components(met.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct(), "candidates")
    one = F.min(F.struct("doc_id", "text_key", "n_shingles"))
    nodes = sets.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"), one.alias("x"))
    nodes = stored(nodes, spark, "near-nodes")
    links = _verified(docs, nodes.join(candidates, "node").select("node", "component", "x.*"), width, percent)

    named = components(links, "near-links").join(nodes, "node")
    lowest = named.groupBy("component").agg(F.min("first").alias("linked"))
    named = stored(named.join(lowest, "component").select("node", "linked"), spark, "near-names")
    names = nodes.join(named, "node", "left").select("node", "n", F.coalesce("linked", "first").alias("component_id"))
    found = lookup(sets.filter("node is not null").select("doc_id", "n_shingles", "node"), names, "node").drop("node")
    return found.unionByName(sets.filter("node is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _verified(docs: DataFrame, chosen: DataFrame, width: int, percent: int) -> DataFrame:
    """Links among candidates: every two blocks of a group meet in one task, which compares their sets."""
    blocks = chosen.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = stored(chosen.join(blocks, "component").select("node", "component", "blocks", "text_key", F.col("doc_id").alias("_id")), docs.sparkSession, "near-candidates")
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(block, other).alias("i"), F.greatest(block, other).alias("j")))
    # Several texts can have one doc_id, or none.
    texts = marked(docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")), F.col("text_key"), placed.select("text_key")).filter("marked").drop("marked")
    texts = texts.join(placed.withColumnRenamed("text_key", "_text_key"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_text_key")))
    schema = "a bigint, b bigint"

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        nodes = rows["node"].to_numpy()
        links = linked(shingle_sets(pa.array(rows["text"], pa.string()), width), percent)
        return pd.DataFrame([(nodes[i], nodes[j]) for i, j in links], columns=["a", "b"]).astype("int64")

    return texts.select("component", "node", "text", F.explode(pairs).alias("pair")).groupBy("component", "pair").applyInPandas(lambda rows: compare(rows), schema)


@own_columns("marked")
def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents of ``docs`` but for those linked with one of smaller ``doc_id``; columns stay."""
    groups = near_groups(docs, width, percent)
    dropped = stored(groups.filter("component_id < doc_id").select("doc_id").distinct(), docs.sparkSession, "near-copies")
    # Most documents need no comparison with the dropped ids and stay where they are.
    known = marked(docs, F.xxhash64("doc_id"), dropped.select(F.xxhash64("doc_id")))
    left = known.filter("marked").join(dropped, "doc_id", "left_anti").select(docs.columns)
    return known.filter("not marked").select(docs.columns).union(left)
