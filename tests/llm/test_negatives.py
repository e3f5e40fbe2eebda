"""Hard negatives against all scores, on made-up vectors with copies, ties and broken rows."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fleetlens.llm import negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, rank string"


def made_up_rows():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(6, 8)) / 3
    rows = [(i, (centres[i % 6] + rng.normal(size=8) / (40 if i % 5 else 8)).astype(np.float32).tolist(), i % 4) for i in range(500)]
    common = rows[20][1]
    rows += [(500 + i, common, 0 if i % 3 else 1) for i in range(300)]  # one vector many times
    rows += [(900, None, 1), (901, common, None), (902, [*common[:7], None], 1), (903, [*common[:7], math.nan], 1), (904, [*common[:7], -math.inf], 1), (905, common[:3], 2), (910, [], 3)]
    return rows


def plain(rows, anchors, few=5, many=10):
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for anchor, vector, label in usable:
        if anchors(anchor):
            ranked = sorted((-score(vector, other), i, kind) for i, other, kind in usable if i != anchor)
            for p, positive, _ in [x for x in ranked if x[2] == label][:few]:
                fits = [(n, i) for n, i, kind in ranked if kind != label and 30 * -p <= 100 * -n <= 90 * -p][:many]
                out |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("block, pivots", [(2500, 1024), (60, 3)])
def test_negatives_equal_all_scores(spark, monkeypatch, block, pivots):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "PIVOTS", pivots)
    monkeypatch.setattr(negatives, "SAMPLE", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 30)
    rows = made_up_rows()
    table = spark.createDataFrame([(*row, "old") for row in rows], SCHEMA).repartition(4)
    found = [tuple(row) for row in negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    want = plain(rows, lambda i: i % 5 == 0)
    assert len(found) == len(want) and set(found) == want


def test_tree_covers_its_rows():
    rng = np.random.default_rng(2)
    points = np.concatenate([rng.normal(size=(700, 5)), np.zeros((100, 5))])
    tree = negatives.CoverTree(points)

    def inside(node):
        return tree.rows[node].tolist() if tree.rows[node] is not None else [row for child in tree.children[node] for row in inside(child)]

    assert sorted(inside(0)) == list(range(800))
    for node, (centre, radius) in enumerate(zip(tree.centres, tree.radii, strict=True)):
        assert np.linalg.norm(points[inside(node)] - centre, axis=1).max() <= radius + 1e-9


def test_visits_leave_a_task_in_small_batches():
    """Made-up anchors that each visit 300 blocks: a task never holds all visits, however many blocks there are."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-99, 99, (400, 4)).astype(np.int32)
    asked = pa.RecordBatch.from_pylist(
        [{"query": i, "vector": v.tolist(), "label": 0, "windows": [[-(2**62), 2**62]]} for i, v in enumerate(vectors)],
        schema=pa.schema([("query", pa.int64()), ("vector", pa.list_(pa.int32())), ("label", pa.int32()), ("windows", pa.list_(pa.list_(pa.int64())))]),
    )
    sample, norm2 = vectors[:5].astype(float), 4 * 99.0**2
    pivots, radii, parts = negatives._augmented(sample[:2], norm2), np.array([400.0, 400.0]), np.array([100, 200])
    batches = list(negatives._visits(asked, sample, np.zeros(5), pivots, radii, parts, norm2, groups=1, most=6, same=True))
    assert max(batch.num_rows for batch in batches) <= negatives.VISITS
    visits = [(row["query"], row["pivot"], row["part"]) for batch in batches for row in batch.select(["query", "pivot", "part"]).to_pylist()]
    assert sorted(visits) == [(query, pivot, part) for query in range(400) for pivot in (0, 1) for part in range(parts[pivot])]


def test_no_rows_and_too_large_ones(spark):
    every = F.lit(True)
    assert negatives.hard_negatives(spark.createDataFrame([], SCHEMA), every).count() == 0
    assert negatives.hard_negatives(spark.createDataFrame([(1, [1.0], 0, ""), (2, [1.0], 1, "")], SCHEMA), every).count() == 0
    with pytest.raises(ValueError, match="too large"):
        negatives.hard_negatives(spark.createDataFrame([(1, [3e30], 0, "")], SCHEMA), every)
