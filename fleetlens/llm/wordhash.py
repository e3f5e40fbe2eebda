"""Words of many texts as 64-bit hashes, in arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Texts handled at once within a batch, and their bytes, which bound a task's memory; the smaller limit is for work that gains nothing from large chunks.
CHUNK_ROWS, CHUNK_CHARS, SMALL_CHUNK = 4000, 12_000_000, 4_000_000


def chunks(batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = CHUNK_CHARS) -> Iterator[pa.RecordBatch]:
    """Slices of ``batches`` of at most ``limit`` bytes of text; a single text is never cut.

    At the end the memory that they took is given back, since Python workers outlive their tasks.
    """
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
        start = 0
        while start < batch.num_rows:
            before = size[start - 1] if start else 0
            stop = min(max(int(np.searchsorted(size, before + limit, "right")), start + 1), start + CHUNK_ROWS)
            yield batch.take(pa.array(range(start, stop)))  # a copy: string kernels misread slices
            start = stop
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array, lower: bool) -> tuple[pa.Array, np.ndarray]:
    """The words of ``texts`` end to end, and where each text's words start; null has none.

    Words are separated by space, tab, line feed, vertical tab, form feed and
    carriage return; ``lower`` turns A-Z into a-z.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    words = parts.flatten()
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate([[0], np.cumsum(real.to_numpy(zero_copy_only=False))])
    offsets = parts.offsets.to_numpy()
    return words.filter(real), before[offsets - offsets[0]]


def word_hashes(words: pa.Array) -> np.ndarray:
    """The hash of each word."""
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    coded = words.dictionary_encode()
    if isinstance(coded, pa.ChunkedArray):
        coded = coded.combine_chunks()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    return hashes[coded.indices.to_numpy()]


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((32, 0xD6E8FEB86659FD93), (29, 0xA0761D6478BD642F)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(32))


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` values; runs that cross from one text into the next are included."""
    out = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for i in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(out)]
    return mix(out)
