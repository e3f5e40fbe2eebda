"""Score texts by an n-gram model of the corpus, held as a weighted backoff automaton.

A state is the longest run of the last words that the model has seen. Where it
has also seen the next word after that run, an arc carries the smoothed
probability. Otherwise the failure arc pays the state's backoff weight and leads
to the run without its first word, down to no context at all. Texts are read
once, left to right.

The model grows with the corpus, so no task holds it whole. Documents are dealt
to blocks; a block asks for the counts of its own n-grams, and those who own the
n-grams answer in the order of the question, so that no n-gram travels back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.wordhash import chunks, mix, split_words, word_hashes

#: Text of one block, whose n-grams a task holds.
BLOCK_BYTES = 6_000_000
#: Words of the longest n-gram, and how many counts the estimate of the next shorter one is worth in each context.
ORDER, PRIOR = 3, 200.0
#: Words that a reader reads; a longer text has several, each with the few words before its own as context.
STRETCH = 256
#: The end of a text; also what its first word follows. No word is empty.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))
#: Bits that tell n-grams of several words apart. Among a trillion different ones, one in 70,000 would share its count with another.
GRAM_BITS = np.uint64(0xFFFFFFFFFFFFFF00)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an END before and after each text, and where each text starts."""
    words, starts = split_words(texts, lower=True)
    return np.insert(word_hashes(words), np.concatenate([starts[:-1], starts[1:]]), END), starts + 2 * np.arange(len(starts))


def _grams(tokens: np.ndarray, starts: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1 to ``order`` words: the places where such an n-gram ends, and its key there.

    The END before a text is context only, and no n-gram begins before it.
    """
    read = np.arange(len(tokens)) - np.repeat(starts[:-1], np.diff(starts))
    keys = tokens
    for n in range(1, order + 1):
        if n > 1:
            keys = mix(np.concatenate([keys[:1], keys[:-1]]) * np.uint64(0x9E3779B97F4A7C15) + tokens)
        at = np.flatnonzero(read >= max(n - 1, 1))
        yield at, keys[at] & GRAM_BITS if n > 1 else keys[at]


def _counted(keys: np.ndarray, learn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in order, how often each occurs where ``learn`` holds, and which of them each key is."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at, learn, len(distinct)).astype(np.int64), at


def _planes(values: np.ndarray) -> bytes:
    """64-bit values as compressed byte planes; those of zeros take no room."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _values(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(planes), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _pack(keys: np.ndarray) -> bytes:
    """Ascending keys as their steps."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(_values(data).view(np.uint64), dtype=np.uint64)


def _pack_counts(counts: np.ndarray) -> bytes:
    return _planes(np.ascontiguousarray(counts, np.int64))


def _counts(data: bytes) -> np.ndarray:
    return _values(data)


class BackoffAutomaton:
    """States, arcs and failure arcs for the n-grams of one block.

    ``grams`` has, for n-grams of one word, of two and so on, their counts in
    the model, and for each place of the block which of them ends there.
    ``total`` is the number of tokens learnt from plus the number of distinct
    ones plus one. State 0 has no context.
    """

    def __init__(self, grams: list[tuple[np.ndarray, np.ndarray]], total: int, prior: float = PRIOR):
        self.context, self.words = len(grams) - 1, len(grams[0][0])
        word, states, free = grams[0][1], [np.zeros(len(grams[0][1]), np.int64)], 1
        for counts, ends in grams[:-1]:
            states.append(ends + free)
            free += len(counts)
        arcs, scores, targets = [], [], []
        failure, shorter = [np.array([-np.log10(total)])], [np.zeros(1, np.int64)]  # no context and an unknown word
        for n, (counts, ends) in enumerate(grams):
            place = np.zeros(len(counts), np.int64)  # one of the places where the n-gram ends
            place[ends[ends >= 0]] = np.flatnonzero(ends >= 0)
            if n:
                before, longest = grams[n - 1][0][grams[n - 1][1][place - 1]], chance[grams[n - 1][1][place]]
                chance = (counts + prior * longest) / (before + prior)
            else:
                chance = (counts + 1) / total
            seen = place[counts > 0]
            arcs.append(states[n][seen - 1] * self.words + word[seen])
            scores.append(np.log10(chance[counts > 0]))
            targets.append(states[min(n + 1, self.context)][seen])
            if n < self.context:
                failure.append(np.log10(prior / (counts + prior)))
                shorter.append(states[n][place])
        self.failure, self.shorter = np.concatenate(failure), np.concatenate(shorter)
        order = np.argsort(np.concatenate(arcs))
        self.arcs = np.append(np.concatenate(arcs)[order], np.iinfo(np.int64).max)  # the last arc ends every search
        self.scores, self.targets = np.append(np.concatenate(scores)[order], 0.0), np.append(np.concatenate(targets)[order], 0)

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each reader's next word, and the state after it."""
        score, after, left = np.zeros(len(state)), np.zeros(len(state), np.int64), np.arange(len(state))
        while len(left):
            arc = state * self.words + word[left]
            place = np.searchsorted(self.arcs, arc)
            hit = self.arcs[place] == arc
            score[left] += np.where(hit, self.scores[place], self.failure[state])
            after[left[hit]] = self.targets[place[hit]]
            fails = ~hit & (state > 0)
            state, left = self.shorter[state[fails]], left[fails]
        return score, after

    def read(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Log-probability of each text after its first word, which is context; all readers take their next word at once."""
        readers = -(-(np.diff(starts) - 1) // STRETCH)
        text = np.repeat(np.arange(len(readers)), readers)
        begin = starts[text] + 1 + STRETCH * (np.arange(len(text)) - np.repeat(np.cumsum(readers) - readers, readers))
        stop = np.minimum(begin + STRETCH, starts[text + 1])
        at = np.maximum(begin - self.context, starts[text])
        order = np.argsort(at - stop, kind="stable")
        text, begin, stop, at = text[order], begin[order], stop[order], at[order]
        state, score = np.zeros(len(at), np.int64), np.zeros(len(at))
        while active := np.count_nonzero(at < stop):
            gain, state[:active] = self.step(state[:active], words[at[:active]])
            score[:active] += np.where(at[:active] >= begin[:active], gain, 0.0)
            at[:active] += 1
        return np.bincount(text, score, len(readers))


def _deal(batch: pa.RecordBatch) -> pa.RecordBatch:
    """The texts of ``batch`` by block, compressed together."""
    order = np.argsort(batch.column("block").to_numpy(), kind="stable")
    batch = batch.take(pa.array(order))
    number = batch.column("block").to_numpy()
    cuts = np.flatnonzero(np.diff(number, prepend=-1))
    texts = pc.fill_null(batch.column("text").cast(pa.large_binary()), b"")
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][: len(texts) + 1]
    data = memoryview(texts.buffers()[2] or b"")
    stops = [*cuts[1:], len(number)]
    offsets = pa.array([*cuts, len(number)], pa.int32())
    lists = [pa.ListArray.from_arrays(offsets, x) for x in (batch.column("doc_id"), batch.column("learn"), pa.array(np.diff(ends)))]
    packed = [zstandard.compress(data[ends[a] : ends[b]], 3) for a, b in zip(cuts, stops, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(number[cuts]), *lists, pa.array(packed, pa.binary())], ["block", "doc_id", "learn", "size", "texts"])


def _read_block(block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block, where each text starts, and which tokens' texts are learnt from."""
    tokens, sizes = [], []
    for size, packed in zip(block["size"].to_pylist(), block["texts"].to_pylist(), strict=True):
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int64)
        texts = pa.Array.from_buffers(pa.large_string(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(zstandard.decompress(packed))])
        found, starts = _tokens(texts)
        tokens.append(found)
        sizes.append(np.diff(starts))
    sizes = np.concatenate(sizes)
    return np.concatenate(tokens), np.concatenate([[0], np.cumsum(sizes)]), np.repeat(_flat(block["learn"]).to_numpy(zero_copy_only=False), sizes)


def _flat(lists: pa.ChunkedArray) -> pa.Array:
    return lists.combine_chunks().flatten()


def _ask(block: pa.Table, owners: int, order: int) -> pa.Table:
    """The n-grams of a block with their counts in it, by owner; each owner is asked for words, if only for its totals."""
    tokens, starts, learn = _read_block(block)
    out = []
    for gram, (at, keys) in enumerate(_grams(tokens, starts, order), 1):
        keys, counts, _ = _counted(keys, learn[at])
        owner = ((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
        cuts = np.searchsorted(owner, np.arange(owners + 1))
        for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            if gram == 1 or a < b:
                out.append((number, gram, _pack(keys[a:b]), _pack_counts(counts[a:b])))
    number = block["block"][0].as_py()
    columns = list(zip(*out, strict=True))
    return pa.table({"owner": pa.array(columns[0], pa.int64()), "block": pa.array([number] * len(out), pa.int64()), "gram": pa.array(columns[1], pa.int32()), "keys": pa.array(columns[2], pa.binary()), "counts": pa.array(columns[3], pa.binary())})


def _answer(asked: pa.Table) -> pa.Table:
    """To each block, the counts of its n-grams in the whole model, in the order of its keys; and the owner's totals."""
    keys = [_unpack(x) for x in asked["keys"].to_pylist()]
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.zeros(len(distinct), np.int64)
    np.add.at(total, at, np.concatenate([_counts(x) for x in asked["counts"].to_pylist()]))
    ends = np.cumsum([len(k) for k in keys])
    counts = [_pack_counts(total[at[end - len(k) : end]]) for k, end in zip(keys, ends, strict=True)]
    answer = asked.drop_columns(["keys", "counts"]).append_column("counts", pa.array(counts, pa.binary()))
    for name, value in (("learnt", total.sum()), ("distinct", np.count_nonzero(total))):
        answer = answer.append_column(name, pa.array([int(value)] * len(answer), pa.int64()))
    return answer


def _score(block: pa.Table, answers: pa.Table, order: int, prior: float) -> pa.Table:
    tokens, starts, _ = _read_block(block)
    answers = answers.sort_by("owner")
    words = answers.filter(pc.equal(answers["gram"], 1))
    learnt = pc.sum(words["learnt"]).as_py()
    total = learnt + pc.sum(words["distinct"]).as_py() + 1
    grams = []
    for gram, (at, keys) in enumerate(_grams(tokens, starts, order), 1):
        ends = np.full(len(tokens), -1)
        distinct, ends[at] = np.unique(keys, return_inverse=True)
        found = answers.filter(pc.equal(answers["gram"], gram))["counts"].to_pylist()
        counts = np.concatenate([np.zeros(0, np.int64), *map(_counts, found)])  # owners hold the keys in order
        if gram == 1:
            ends[starts[:-1]] = np.searchsorted(distinct, END)
        grams.append((counts, ends))
    known, words = grams[0]
    read = np.ones(len(tokens), bool)
    read[starts[:-1]] = False
    sums = lambda x: np.add.reduceat(np.where(read, x, 0), starts[:-1])
    return pa.table({
        "doc_id": _flat(block["doc_id"]),
        "held_out": pc.invert(_flat(block["learn"])),
        "n_tokens": pa.array(np.diff(starts).astype(np.int64) - 1),
        "n_known": pa.array(sums((known > 0).astype(np.int64)[words])),
        "train_tokens": pa.array([learnt] * (len(starts) - 1), pa.int64()),
        "base_score": pa.array(sums(np.log10((known + 1) / total)[words])),
        "score": pa.array(BackoffAutomaton(grams, total, prior).read(words, starts)),
    })


def score_texts(docs: DataFrame, learn: Column, order: int = ORDER, prior: float = PRIOR) -> DataFrame:
    """The log10 probability of every text under a model learnt from the documents where ``learn`` holds.

    Tokens are the words of the text with A-Z lower-cased, then one end. The
    model knows n-grams of up to ``order`` words. Returns
    ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens the model has
    seen), ``train_tokens``, ``base_score`` (without context) and ``score``.
    Null text is empty; a null ``learn`` holds the document out. Repeated rows
    count as often as they occur.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    blocks = (size or 0) // BLOCK_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_deal, chunks(batches))

    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("bigint"))
    dealt = dealt.mapInArrow(deal, f"block bigint, doc_id array<{kind}>, learn array<boolean>, size array<bigint>, texts binary")
    asked = dealt.groupBy("block").applyInArrow(lambda t: _ask(t, blocks, order), "owner bigint, block bigint, gram int, keys binary, counts binary")
    answers = asked.groupBy("owner", "gram").applyInArrow(_answer, "owner bigint, block bigint, gram int, counts binary, learnt bigint, distinct bigint")
    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        lambda texts, found: _score(texts, found, order, prior),
        f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double",
    )
