"""Remove passages that repeat across documents, window by window.

A window is a run of words. Its minimiser is the smallest hash of the short
runs within it; consecutive windows with one minimiser are packed as one string
and sent to the minimiser's bucket, so equal windows meet there. A bucket
sorts its windows and reports all but the first of each. Short runs that are
frequent in the corpus are minimisers only where a window has no other, so
common phrases don't fill a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import own_columns
from fleetlens.llm.wordhash import SMALL_CHUNK, chunks, split_words, windows, word_hashes

WINDOW = 20
#: Words of the runs that minimisers are drawn from.
RUN = 4
#: A short run that is more than one in so many is frequent, so there are at most this many frequent ones.
FREQUENT_PART = 100_000
#: How often a run occurs at least in a chunk that counts it.
LEAST_COUNT = 8
#: Packed bytes that a bucket should hold.
BUCKET_BYTES = 12_000_000


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The short runs that are frequent within a chunk with their counts, and the number of all runs under null."""
    for batch in chunks(batches, limit=SMALL_CHUNK):
        runs, counts = np.unique(windows(word_hashes(split_words(batch.column("text"), lower=False)[0]), RUN), return_counts=True)
        often = (counts >= LEAST_COUNT) & (counts * FREQUENT_PART > counts.sum())
        found = pa.array([None, *runs[often].view(np.int64).tolist()], pa.int64())
        yield pa.RecordBatch.from_arrays([found, pa.array([counts.sum(), *counts[often]], pa.int64())], ["run", "n"])


def frequent_runs(docs: DataFrame) -> np.ndarray:
    """Hashes of the frequent short runs, ascending.

    A run counts in the chunks of text where it is frequent, so one that is
    barely frequent may be missed. That changes where windows meet, not what is found.
    """
    counts = docs.select("text").mapInArrow(count_runs, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
    # The number of all runs, then the most frequent ones; no more than these can be frequent.
    most = counts.orderBy(F.col("run").isNotNull(), F.desc("n")).limit(FREQUENT_PART + 1).collect()
    often = [row["run"] for row in most[1:] if row["n"] * FREQUENT_PART > most[0]["n"]]
    return np.sort(np.array(often, np.int64).view(np.uint64))


def _minimisers(hashes: np.ndarray, width: int, frequent: np.ndarray) -> np.ndarray:
    """The minimiser of each window; frequent runs come after all others."""
    runs = windows(hashes, RUN)
    last = np.zeros(len(runs), bool)
    if len(frequent):
        last = frequent.take(np.searchsorted(frequent, runs), mode="clip") == runs
    return _sliding_least(runs >> np.uint64(1) | last.astype(np.uint64) << np.uint64(63), width - RUN + 1)


def _later(keys: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which of ``keys`` also occur earlier in ``order``; ``order`` sorts the keys by place."""
    ranked = order[np.argsort(keys[order], kind="stable")]
    again = np.zeros(len(keys), bool)
    again[ranked[1:]] = keys[ranked[1:]] == keys[ranked[:-1]]
    return again


def _runs(marked: np.ndarray, *breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of marked places over which each of ``breaks`` stays the same."""
    new = np.ones(len(marked), bool)
    new[1:] = ~marked[:-1]
    for values in breaks:
        new[1:] |= values[1:] != values[:-1]
    at = np.flatnonzero(marked & new)
    stop = np.ones(len(marked), bool)
    stop[:-1] = new[1:] | ~marked[1:]
    return at, np.flatnonzero(marked & stop) + 1


def _distinct_rows(batch: pa.RecordBatch) -> pa.RecordBatch:
    """``batch`` with one row of each document, so that a repeated row is no later copy of itself."""
    rows = np.stack([batch.column("place_id").to_numpy(), batch.column("text_key").to_numpy()], axis=1)
    first = np.unique(rows, axis=0, return_index=True)[1]
    return batch if len(first) == len(rows) else batch.take(pa.array(np.sort(first)))


def pack(batches: Iterator[pa.RecordBatch], width: int, buckets: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Packed windows of each document, and the windows already seen earlier within the same chunk.

    Only the first of equal windows in a chunk travels, so a passage that many
    documents share reaches its bucket once per chunk.
    """
    for batch in chunks(batches):
        batch = _distinct_rows(batch)
        place_ids, keys = batch.column("place_id").to_numpy(), batch.column("text_key").to_numpy()
        words, starts = split_words(batch.column("text"), lower=False)
        if len(words) < width:
            continue
        hashes = word_hashes(words)
        doc = np.repeat(np.arange(batch.num_rows), np.diff(starts))
        whole = windows(hashes, width)
        valid = doc[: len(whole)] == doc[width - 1 :]
        place = np.argsort(np.lexsort((keys, place_ids)))
        at = np.flatnonzero(valid)
        order = np.argsort(place[doc[at]], kind="stable")
        again = np.zeros(len(whole), bool)
        again[at] = _later(whole[at], order)
        least = _minimisers(hashes, width, frequent)
        sent, sent_end = _runs(valid & ~again, least, doc[: len(whole)])
        gone, gone_end = _runs(again, doc[: len(whole)])
        # One buffer of all words, so that a packed string is a slice of it.
        ends = np.cumsum(pc.binary_length(words).to_numpy() + 1)
        text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())), " ")[0].as_buffer().to_pybytes()
        begin, stop = np.concatenate([sent, gone]), np.concatenate([sent_end, gone_end])
        bucket = np.concatenate([least[sent], keys[doc[gone]].view(np.uint64)]) % np.uint64(buckets)
        first, last = np.concatenate([[0], ends])[begin], ends[stop + width - 2] - 1
        last[len(sent) :] = first[len(sent) :]  # known runs travel without words
        rows = doc[begin]
        numbers = np.stack([place_ids[rows], keys[rows], begin - starts[rows], stop - begin], axis=1)
        order = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[order], prepend=np.uint64(buckets)))
        packets, press = [], zstandard.ZstdCompressor(level=3)
        for part in np.split(order, cuts[1:]):
            strings = b"\n".join([text[a:b] for a, b in zip(first[part].tolist(), last[part].tolist(), strict=True)])
            packets.append(press.compress(np.int64(len(part)).tobytes() + numbers[part].T.tobytes() + strings))
        yield pa.RecordBatch.from_arrays([pa.array(bucket[order][cuts].astype(np.int64)), pa.array(packets, pa.binary())], ["bucket", "packet"])


def repeated(packets: pa.Table, width: int) -> pa.Table:
    """Runs of windows in a bucket that also start earlier; rows without words are such runs already."""
    numbers, strings = [], []
    for packet in packets["packet"].to_pylist():
        data = zstandard.decompress(packet)
        n = int(np.frombuffer(data, np.int64, 1)[0])
        numbers.append(np.frombuffer(data, np.int64, 4 * n, 8).reshape(4, n))
        strings.append(data[8 + 32 * n :])
    numbers = np.concatenate(numbers, axis=1)
    strings = pc.split_pattern(pa.array([b"\n".join(strings).decode()], pa.large_string()), "\n").flatten()
    known = pc.equal(pc.binary_length(strings), 0).to_numpy(zero_copy_only=False)
    out = [numbers[:, known]]
    ids, keys, begins, counts = rows = numbers[:, ~known]
    if len(ids):
        words, starts = split_words(strings.filter(pa.array(~known)), lower=False)
        hashes = word_hashes(words)
        row = np.repeat(np.arange(len(counts)), counts)
        offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = starts[row] + offset
        windowed = windows(hashes, width)[at]
        # Sorted by content, then by place: all but the first of equal windows go, unless a repeated row holds the same place.
        ranked = np.lexsort((begins[row] + offset, keys[row], ids[row], windowed))
        new = np.concatenate([[True], windowed[ranked[1:]] != windowed[ranked[:-1]]])
        lead = np.empty(len(row), np.int64)
        lead[ranked] = ranked[np.flatnonzero(new)][np.cumsum(new) - 1]
        again = np.flatnonzero(lead != np.arange(len(row)))
        one, two = row[again], row[lead[again]]
        same = (ids[one] != ids[two]) | (keys[one] != keys[two]) | (begins[one] + offset[again] != begins[two] + offset[lead[again]])
        for i in range(width):  # windows of equal hash are compared word by word
            same &= hashes[at[again] + i] == hashes[at[lead[again]] + i]
        marked = np.zeros(len(row), bool)
        marked[again[same]] = True
        begin, stop = _runs(marked, row)
        found = rows[:, row[begin]].copy()
        found[2] += offset[begin]
        found[3] = stop - begin
        out.append(found)
    return pa.table(dict(zip(["place_id", "text_key", "start", "n_windows"], np.concatenate(out, axis=1), strict=True)))


@own_columns("place_id", "text_key", "runs")
def remove_repeats(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """``docs`` with ``clean_text``, ``n_words`` and ``n_removed``.

    A word goes when a window of ``width`` words covers it whose words also
    start earlier: in a document of smaller ``doc_id``, or earlier in its own.
    Windows are judged on the input. ``clean_text`` is the kept words with one
    space between them. Null text has no words; a null ``doc_id`` comes before
    all others; documents of one ``doc_id`` are ordered by a hash of their
    text, and rows that agree in both are one document. Other columns pass
    through; those named like an added one are replaced.
    """
    docs = docs.drop("clean_text", "n_words", "n_removed")
    keyed = docs.withColumns({"place_id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))), "text_key": F.xxhash64("text")})
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 3 * size // BUCKET_BYTES + 1
    frequent = frequent_runs(docs)
    runs = (
        keyed.select("place_id", "text_key", "text")
        .mapInArrow(lambda batches: pack(batches, width, buckets, frequent), "bucket bigint, packet binary")
        .groupBy("bucket")
        .applyInArrow(lambda packets: repeated(packets, width), "place_id bigint, text_key bigint, start bigint, n_windows bigint")
        .groupBy("place_id", "text_key")
        .agg(F.collect_set(F.struct("start", "n_windows")).alias("runs"))
    )

    def clean(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts, total, removed = [], [], []
            for text, found in zip(rows["text"], rows["runs"], strict=True):
                words = (text or "").encode().split()
                keep = np.ones(len(words), bool)
                for run in found if found is not None else ():
                    keep[run["start"] : run["start"] + run["n_windows"] + width - 1] = False
                texts.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
                total.append(len(words))
                removed.append(len(words) - int(keep.sum()))
            yield rows.drop(columns="runs").assign(clean_text=texts, n_words=total, n_removed=removed)

    found = keyed.join(runs, ["place_id", "text_key"], "left").drop("place_id", "text_key")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return found.mapInPandas(clean, f"{fields}, clean_text string, n_words bigint, n_removed bigint")


def repeat_report(docs: DataFrame, width: int = WINDOW) -> DataFrame:
    """One row per document: its words, those removed, and SHA-256 of the text that is kept."""
    return remove_repeats(docs.select("doc_id", "text"), width).select("doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256"))
