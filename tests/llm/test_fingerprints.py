"""Near copies by fingerprint against brute force, on made-up texts and fingerprints."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from fleetlens.llm import fingerprints

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def plain_simhash(text, width=4):
    words = WORDS.findall((text or "").encode().lower().decode())
    runs = [" ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(run.encode(), 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(values, distance):
    """For each position, the first one that steps of at most ``distance`` bits lead to."""
    left, out = set(range(len(values))), {}
    while left:
        start = min(left)
        todo = [start]
        left.discard(start)
        while todo:
            now = todo.pop()
            out[now] = start
            near = {i for i in left if (values[i] ^ values[now]).bit_count() <= distance}
            left -= near
            todo += near
    return [out[i] for i in range(len(values))]


def made_up_texts():
    rng = np.random.default_rng(3)
    word = lambda: "".join(rng.choice(list("abcdé"), 4))
    texts = [None, "", " \n", "one", "ONE", "One Two", "É é", "a\x1cb a b", "a b c d", "a b c d e", "x y x y x y x y"]
    for _ in range(12):  # copies of a text with a word changed here and there
        words = [word() for _ in range(300)]
        texts.append(" ".join(words))
        for _ in range(4):
            words[rng.integers(300)] = word()
            texts.append("\t".join(words))
    return [*texts, " ".join(word() for _ in range(60_000)), texts[11], texts[11].upper()]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(100 + i, text, "old", i) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id bigint, text string, fingerprint string, n int").repartition(3)
    values = [plain_simhash(text) for text in texts]
    reach = smallest_reachable(values, 4)
    want = Counter((100 + i, f"{value:016x}", 100 + first) for i, (value, first) in enumerate(zip(values, reach, strict=True)))
    want[103, f"{values[3]:016x}", 100 + reach[3]] += 1
    assert len(set(reach)) < len(set(values))  # some different fingerprints are linked
    assert Counter(map(tuple, fingerprints.fingerprint_groups(docs).collect())) == want


def test_no_rows_and_no_ids(spark):
    schema = "doc_id bigint, text string"
    assert fingerprints.fingerprint_groups(spark.createDataFrame([], schema)).count() == 0
    found = fingerprints.fingerprint_groups(spark.createDataFrame([(None, "same"), (None, "same"), (5, "same"), (None, "alone")], schema))
    assert Counter((row["doc_id"], row["component_id"]) for row in found.collect()) == {(None, 5): 2, (5, 5): 1, (None, None): 1}


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_links_within_the_distance(spark, distance, monkeypatch):
    """A third of the fingerprints lie close together; buckets are cut into parts that share no value."""
    monkeypatch.setattr(fingerprints, "LISTED", 50_000)
    rng = np.random.default_rng(distance)
    values = {int(x) for x in rng.integers(0, 2**63, 150, np.uint64)}
    for near, flips in ((12345, 3), (2**64 - 1, 5)):
        for _ in range(60):
            values.add(near ^ sum({1 << int(bit) for bit in rng.integers(0, 64, flips)}))
    values = sorted(values)
    known = spark.createDataFrame(pa.table({"fingerprint": np.array(values, np.uint64).view(np.int64)}).to_pandas())
    links = [(a % 2**64, b % 2**64) for a, b in fingerprints.near_fingerprints(known, distance).collect()]
    place = {value: i for i, value in enumerate(values)}
    root = list(range(len(values)))
    for _ in values:
        for a, b in links:
            root[place[a]] = root[place[b]] = min(root[place[a]], root[place[b]])
    assert root == smallest_reachable(values, distance)


def test_frequent_key_stays_in_place(spark):
    """Rows of a key with a third of all rows are not sent to one task."""
    from fleetlens.llm.text import lookup

    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") + 10).alias("k"))
    values = rows.groupBy("k").agg(F.count("*").alias("n"), F.max("k").alias("v"))
    found = lookup(rows, values, "k")
    assert found.columns == ["k", "v"] and found.count() == 3000 and found.filter("k <> v").count() == 0
