"""Mix documents so that each domain gets its share of the tokens.

A classifier fitted on labelled documents gives every document a probability
for each domain. Document rates (how often a document is used) then follow from
non-negative least squares: projected gradient steps bring the expected tokens
of each domain to their targets. Only one number per domain leaves the
executors in a step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetlens.llm.text import own_columns, stored
from fleetlens.llm.wordhash import SMALL_CHUNK, chunks, split_words, word_hashes

#: Hashed features, the last of which hold a text's style.
FEATURES, STYLES = 1 << 17, 64
#: Labelled documents that the classifier is fitted on.
SAMPLE = 6000
STEPS, TOLERANCE = 60, 1e-3


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct features of the texts end to end, where each text's features start, and words by text.

    Features are hashed words, A-Z lower-cased, and tenths of the shares of
    repeated words, capitals and symbols.
    """
    words, starts = split_words(texts, lower=True)
    hashes = (word_hashes(words) % np.uint64(FEATURES - STYLES)).astype(np.int64)
    count = np.diff(starts)
    doc = np.repeat(np.arange(len(count)), count)
    distinct = np.unique(doc * FEATURES + hashes)
    own = np.bincount(distinct // FEATURES, minlength=len(count))
    plain = pc.fill_null(texts, "")
    length = np.maximum(pc.utf8_length(plain).to_numpy(), 1)
    shares = [1 - own / np.maximum(count, 1)] + [
        pc.utf8_length(pc.replace_substring_regex(plain, pattern, "")).to_numpy() / length for pattern in (r"[^A-Z]+", r"[^#*$%&|<>!]+")
    ]
    style = [np.arange(len(count)) * FEATURES + FEATURES - STYLES + 12 * i + np.ceil(10 * share).astype(np.int64) for i, share in enumerate(shares)]
    both = np.sort(np.concatenate([distinct, *style]))
    return both % FEATURES, np.searchsorted(both, np.arange(len(count) + 1) * FEATURES), count


def _posteriors(weights: np.ndarray, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
    scores = np.add.reduceat(weights[features], starts[:-1], axis=0) / np.sqrt(np.diff(starts))[:, None]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def sample_labelled(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``text`` and ``domain`` of the ``sample`` labelled documents that ``fit_domains`` would take.

    ``labels`` has ``doc_id`` and ``domain``. Only ids and hashes are sorted;
    of the texts, just those chosen are read.
    """
    spark = docs.sparkSession
    keys = docs.select("doc_id", F.xxhash64("text").alias("key")).join(labels.filter("domain is not null"), "doc_id")
    chosen = keys.groupBy("key", "domain").agg(F.min("doc_id").alias("doc_id")).orderBy("key", "domain").limit(sample)
    chosen = stored(chosen, spark, "labelled-sample")
    return docs.select("doc_id", "text", F.xxhash64("text").alias("key")).join(F.broadcast(chosen), ["doc_id", "key"]).select("text", "domain")


def fit_domains(labelled: DataFrame, domains: list[str], sample: int = SAMPLE, rounds: int = 150) -> np.ndarray:
    """Weights by feature and domain of a softmax classifier for the column ``domain``.

    It is fitted on the ``sample`` labelled texts that come first in the order
    of a hash; copies of a text with one label count once, and rows with
    another label or none are left out.
    """
    known = labelled.filter(F.col("domain").isin(domains)).select("domain", "text", F.xxhash64("text").alias("key"))
    chosen = known.dropDuplicates(["key", "domain"]).orderBy("key", "domain").limit(sample).toArrow()
    weights = np.zeros((FEATURES, len(domains)), np.float32)
    if not chosen.num_rows:
        return weights
    parts = [text_features(batch.column("text")) for batch in chunks(iter(chosen.to_batches()), limit=SMALL_CHUNK)]
    features, sizes = np.concatenate([part[0] for part in parts]), np.concatenate([np.diff(part[1]) for part in parts])
    wanted = np.array([[label == d for d in domains] for label in chosen["domain"].to_pylist()], np.float32)
    often = np.bincount(features, minlength=FEATURES)
    used, keep = np.flatnonzero(often), (often > 1)[features]  # a word of one document says nothing about others
    codes = (np.cumsum(often > 0) - 1)[features[keep]]
    doc = np.repeat(np.arange(len(wanted)), sizes)[keep]
    scale = 1 / np.sqrt(sizes)[doc]
    del chosen, parts, features, keep
    pa.default_memory_pool().release_unused()
    fitted, speed = np.zeros((len(used), len(domains))), np.full((len(used), len(domains)), 1e-6)
    for _ in range(rounds):
        scores = np.stack([np.bincount(doc, fitted[codes, k] * scale, len(wanted)) for k in range(len(domains))], axis=1)
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = chance / chance.sum(axis=1, keepdims=True) - wanted
        slope = np.stack([np.bincount(codes, error[doc, k] * scale, len(used)) for k in range(len(domains))], axis=1) + 1e-3 * fitted
        speed += slope**2
        fitted -= 0.5 * slope / np.sqrt(speed)
    weights[used] = fitted
    return weights


def domain_chances(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens`` (words) and ``chances``, the probability of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, limit=SMALL_CHUNK):
            features, starts, count = text_features(batch.column("text"))
            chances = _posteriors(shared.value, features, starts).astype(float)
            ends = pa.array(np.arange(len(chances) + 1, dtype=np.int32) * chances.shape[1])
            names = [name for name in batch.schema.names if name != "text"]
            columns = [*(batch.column(name) for name in names), pa.array(count.astype(np.int64)), pa.ListArray.from_arrays(ends, pa.array(chances.ravel()))]
            yield pa.RecordBatch.from_arrays(columns, [*names, "n_tokens", "chances"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name != "text")
    return docs.mapInArrow(run, f"{fields}n_tokens bigint, chances array<double>")


def _rates(chances: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Rates after ``steps``, from 1; none falls below 0."""
    rates = np.ones(len(chances))
    for step in steps:
        rates = np.maximum(0.0, rates - chances @ step)
    return rates


def _chances(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("chances").flatten().to_numpy().reshape(batch.num_rows, -1)


def fit_rates(documents: DataFrame, weights: list[float]) -> np.ndarray:
    """Gradient steps that lead each document's rate from 1 to its fitted value, one number per domain and step.

    Minimises the squared distance between the expected tokens of each domain
    and its part of all tokens, over rates of at least 0. A domain's distance
    counts relative to its tokens, so one step length suits all. ``weights``
    are scaled to a sum of 1; domains without tokens are left. Steps end when
    one moves less than ``TOLERANCE`` of the tokens.
    """
    steps = np.zeros((0, len(weights)))
    there = target = before = None
    while len(steps) <= STEPS:

        def expected(batches: Iterator[pa.RecordBatch], steps: np.ndarray = steps) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chances = _chances(batch)
                tokens = (batch.column("n_tokens").to_numpy() * _rates(chances, steps)) @ chances
                yield pa.RecordBatch.from_arrays([pa.array(range(len(tokens))), pa.array(tokens)], ["domain", "tokens"])

        sums = documents.select("n_tokens", "chances").mapInArrow(expected, "domain bigint, tokens double").groupBy("domain").agg(F.sum("tokens"))
        now = np.zeros(len(weights))
        for domain, tokens in sums.collect():
            now[domain] = tokens
        if there is None:
            there, target = now, np.array(weights) / sum(weights) * now.sum()
        elif np.abs(now - before).sum() <= TOLERANCE * there.sum():
            break
        before = now
        steps = np.vstack([steps, np.divide(now - target, there, out=np.zeros(len(there)), where=there > 0)])
    return steps


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], sample: int = SAMPLE) -> DataFrame:
    """``docs`` without ``text``, with ``n_tokens``, ``chances`` (in the order of ``targets``) and ``rate``.

    ``labelled`` has ``text`` and ``domain``; ``targets`` gives each domain's
    share of the tokens. Null text has no tokens. Without labelled rows every
    domain is as likely as the others. Other columns pass through.
    """
    weights = fit_domains(labelled, list(targets), sample)
    documents = stored(domain_chances(docs.drop("n_tokens", "chances", "rate"), weights), docs.sparkSession, "domain-chances")
    steps = fit_rates(documents, list(targets.values()))

    def rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_rates(_chances(batch), steps))], [*batch.schema.names, "rate"])

    return documents.mapInArrow(rated, T.StructType([*documents.schema.fields, T.StructField("rate", T.DoubleType())]))


@own_columns("_text", "_id", "_key", "_times", "_copy")
def mix_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], sample: int = SAMPLE) -> DataFrame:
    """The mixed corpus, with the columns of ``docs``: a document of rate 1.3 is there once, and in 3 of 10 cases twice."""
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    rates = document_rates(docs.select("doc_id", F.xxhash64("text").alias("_text"), "text"), labelled, targets, sample)
    chance = F.pmod(F.xxhash64("doc_id", "_text"), F.lit(1_000_000)) / 1_000_000
    times = rates.groupBy(F.col("doc_id").alias("_id"), "_text").agg(F.floor(F.first("rate") + F.first(chance)).cast("int").alias("_times"))
    joined = keyed.join(times.withColumnRenamed("_text", "_key"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")))
    return joined.filter("_times > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_times")))).select(docs.columns)
