"""Hard negatives: rows of another label that an anchor scores high, but clearly below a positive.

The score is an inner product. An added coordinate gives all candidates one norm,
so a higher score means a shorter distance, and covering balls bound the scores
within them. Candidates are dealt to balls around pivots, and each block of a ball
is a cover tree: a node covers its rows within a radius, which shrinks from level
to level. An anchor visits only blocks and nodes that can hold scores it looks for,
the most promising first, and compares exactly in the leaves.

Rows of equal vector and label score alike. They are searched as one, and so are
equal anchors.
"""

from __future__ import annotations

import bisect
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import lookup, stored

#: Rows of a block, pivots at most, rows whose scores set the first bounds, and anchors that visit a block together.
BLOCK_ROWS, PIVOTS, SAMPLE, ANCHORS = 2500, 1024, 4096, 20_000
#: On large inputs one row in so many sets the first bounds, up to a number that every task can hold.
SAMPLE_PART, MOST_SAMPLED = 16, 65_536
#: Anchors that are compared with the sample at once, and visits to blocks that leave a task at once.
COMPARED, VISITS = 100, 5000
#: How much smaller the balls of the next level are, the rows they must hold on average, and those that need no balls.
SHRINK, BALL, LEAF = 0.8, 16, 128
#: Largest squared norm whose sums are exact in doubles.
EXACT = 2.0**53


class CoverTree:
    """Nodes over ``points`` (rows of one norm): each has a centre, a radius that covers its rows, and children or rows.

    Where the balls of the next level would hold few rows each, as happens when
    all points are about equally far apart, the node keeps its rows.
    """

    def __init__(self, points: np.ndarray):
        self.points = points
        self.centres, self.radii, self.children, self.rows = [], [], [], []
        todo = [(np.arange(len(points)), 0, None)] if len(points) else []
        while todo:
            rows, centre, parent = todo.pop()
            far = self._distances(rows, centre)
            node = len(self.radii)
            self.centres.append(centre)
            self.radii.append(far.max())
            self.children.append([])
            if parent is not None:
                self.children[parent].append(node)
            balls = self._balls(rows, centre, far) if len(rows) > LEAF and far.max() > 0 else None
            self.rows.append(rows if balls is None else None)
            todo += [(inside, middle, node) for inside, middle in balls or []]
        self.centres, self.radii = points[self.centres], np.array(self.radii)

    def _distances(self, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.linalg.norm(self.points[rows] - self.points[centre], axis=1)

    def _balls(self, rows: np.ndarray, centre: int, far: np.ndarray) -> list[tuple[np.ndarray, int]] | None:
        """The rows within each ball of the next level and its centre; none if they are too many balls."""
        radius, balls, most = SHRINK * far.max(), [], len(rows) // BALL
        while len(balls) < most:
            near = far <= radius
            balls.append((rows[near], centre))
            rows = rows[~near]
            if not len(rows):
                return balls
            centre = rows[0]
            far = self._distances(rows, centre)
        return None


def _augmented(vectors: np.ndarray, norm2: float) -> np.ndarray:
    """``vectors`` with a coordinate that gives each the squared norm ``norm2``."""
    rest = norm2 - np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(np.maximum(rest, 0))])


def _bounds(queries: np.ndarray, centres: np.ndarray, radii: np.ndarray, norm2: float) -> tuple[np.ndarray, np.ndarray]:
    """The lowest and the highest score that each query can have with a row of each ball."""
    own = np.einsum("ij,ij->i", queries, queries)[:, None]
    far = np.sqrt(np.maximum(own + norm2 - 2 * queries @ centres[:, :-1].T, 0))
    slack = 1e-9 * (own + norm2) + 1e-6
    return (own + norm2 - (far + radii) ** 2) / 2 - slack, (own + norm2 - np.maximum(far - radii, 0) ** 2) / 2 + slack


def _search(tree: CoverTree, leaves: dict[int, np.ndarray], ids: list[list[int]], query: np.ndarray, fits: np.ndarray, windows: list[tuple[int, int]], most: int, lowest: list[float], highest: list[float]) -> list[list[tuple[int, int]]]:
    """For each window of scores, the first ``most`` ``(-score, id)`` among the rows where ``fits`` holds.

    ``leaves`` has the vectors of each leaf's rows, and ``ids`` those of every row.
    """
    found: list[list[tuple[int, int]]] = [[] for _ in windows]
    least = [low for low, _ in windows]
    heap = [(-highest[0], 0)]
    while heap:
        best, node = heapq.heappop(heap)
        wanted = [i for i, (_, high) in enumerate(windows) if -best >= least[i] and lowest[node] <= high]
        if not wanted:
            continue
        if tree.rows[node] is None:
            for child in tree.children[node]:
                heapq.heappush(heap, (max(best, -highest[child]), child))
            continue
        here, down = tree.rows[node], -(leaves[node] @ query)
        inside = np.flatnonzero((down <= -min(least[i] for i in wanted)) & (down >= -max(windows[i][1] for i in wanted)))
        inside = inside[fits[here[inside]]]
        if not len(inside):
            continue
        inside = inside[np.argsort(down[inside], kind="stable")]
        here, down = here[inside], down[inside].tolist()
        for i in wanted:
            start, stop = bisect.bisect_left(down, -windows[i][1]), bisect.bisect_right(down, -least[i])
            if stop - start > most:  # those that tie with the last one stay
                stop = bisect.bisect_right(down, down[start + most - 1])
            if start < stop:
                new = [(int(down[j]), vec_id) for j in range(start, stop) for vec_id in ids[here[j]]]
                found[i] = sorted(found[i] + new)[:most]
                if len(found[i]) == most:
                    least[i] = -found[i][-1][0]
    return found


def _vectors(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(-1, size).astype(float)


def _visits(asked: pa.RecordBatch, sample: np.ndarray, labels: np.ndarray, pivots: np.ndarray, radii: np.ndarray, parts: np.ndarray, norm2: float, groups: int, most: int, same: bool) -> Iterator[pa.RecordBatch]:
    """Each query with every block that can hold scores it looks for, a bounded number of rows at a time.

    Scores within the ``sample`` raise the lowest score of a window where ``most`` are known to be above it.
    """
    first = np.cumsum(parts) - parts
    pivot_of = np.repeat(np.arange(len(parts)), parts)
    for start in range(0, asked.num_rows, COMPARED):
        rows = asked.slice(start, COMPARED)
        vectors = _vectors(rows.column("vector"), sample.shape[1])
        lowest, highest = _bounds(vectors, pivots, radii, norm2)
        scores, visit, windows = vectors @ sample.T, np.zeros(lowest.shape, bool), []
        for i, (label, asked_for) in enumerate(zip(rows.column("label").to_pylist(), rows.column("windows").to_pylist(), strict=True)):
            fits, raised = np.sort(scores[i][(labels == label) == same]), []
            for low, high in asked_for:
                known = np.searchsorted(fits, high, "right")
                if known - np.searchsorted(fits, low, "left") >= most:
                    low = int(fits[known - most])
                raised.append([low, high])
                visit[i] |= (highest[i] >= low) & (lowest[i] <= high)
            windows.append(raised)
        query, block = np.nonzero(np.repeat(visit, parts, axis=1))
        windows, group = pa.array(windows, pa.list_(pa.list_(pa.int64()))), rows.column("query").to_numpy() % groups
        for begin in range(0, len(query), VISITS):
            who, where = query[begin : begin + VISITS], block[begin : begin + VISITS]
            pivot = pivot_of[where]
            columns = [pa.array(pivot, pa.int64()), pa.array(where - first[pivot], pa.int64()), pa.array(group[who], pa.int32())]
            columns += [rows.column(name).take(pa.array(who)) for name in ("query", "vector", "label")]
            yield pa.RecordBatch.from_arrays([*columns, windows.take(pa.array(who))], ["pivot", "part", "group", "query", "vector", "label", "windows"])


class _Index:
    """Candidates in blocks, with what is needed to tell which blocks a query must visit."""

    def __init__(self, candidates: DataFrame, size: int, norm2: float, queries: int):
        spark = candidates.sparkSession
        count = candidates.count()
        sampled = min(max(SAMPLE, count // SAMPLE_PART), MOST_SAMPLED)
        sample = candidates.orderBy(F.xxhash64("vector", "label"), "label").limit(sampled).select("vector", "label").toArrow()
        self.size, self.norm2, self.queries = size, norm2, queries
        self.sample, self.labels = _vectors(sample["vector"], size), sample["label"].to_numpy()
        pivots = _augmented(self.sample[: min(PIVOTS, -(-count // BLOCK_ROWS))], norm2)
        self.pivots = pivots

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                points = _augmented(_vectors(batch.column("vector"), size), norm2)
                nearest = np.argmax(points @ pivots.T, axis=1)
                far = np.linalg.norm(points - pivots[nearest], axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest), pa.array(far)], [*batch.schema.names, "pivot", "far"])

        dealt = stored(candidates.mapInArrow(deal, "vector array<int>, label int, ids array<bigint>, pivot bigint, far double"), spark, "negative-candidates")
        self.radii, self.parts = np.full(len(pivots), -1.0), np.zeros(len(pivots), np.int64)
        for pivot, far, n in dealt.groupBy("pivot").agg(F.max("far"), F.count("*")).collect():  # one row per pivot
            self.radii[pivot], self.parts[pivot] = far, -(-n // BLOCK_ROWS)
        self.groups = -(-queries // ANCHORS)
        parts = F.element_at(F.array(*map(F.lit, self.parts.tolist() or [1])), (F.col("pivot") + 1).cast("int"))
        part = F.pmod(F.xxhash64("vector", "label"), parts)
        self.blocks = dealt.select("pivot", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(max(self.groups, 1) - 1))).alias("group"), "vector", "label", "ids")

    def first(self, queries: DataFrame, most: int, same: bool) -> DataFrame:
        """The first ``most`` candidates, by score and then id, in each of a query's ``windows``: ``query``, ``place``, ``score``, ``vec_id``.

        ``queries`` has ``query``, ``vector``, ``label`` and ``windows`` (lists of lowest and highest score);
        ``same`` asks for candidates of the query's label, otherwise of all others.
        """
        size, norm2, groups = self.size, self.norm2, max(self.groups, 1)
        shared = queries.sparkSession.sparkContext.broadcast((self.sample, self.labels, self.pivots, self.radii, self.parts))

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for asked in batches:
                yield from _visits(asked, *shared.value, norm2, groups, most, same)

        def search(rows: pa.Table, asked: pa.Table) -> pa.Table:
            out = [np.zeros((0, 4), np.int64)]
            if rows.num_rows and asked.num_rows:
                known, ids, labels = _vectors(rows["vector"], size), rows["ids"].to_pylist(), rows["label"].to_numpy()
                tree = CoverTree(_augmented(known, norm2))
                leaves = {node: known[inside] for node, inside in enumerate(tree.rows) if inside is not None}
                fitting = {label: (labels == label) == same for label in pc.unique(asked["label"]).to_pylist()}
                for start in range(0, asked.num_rows, 1000):
                    some = asked.slice(start, 1000)
                    vectors = _vectors(some["vector"], size)
                    lowest, highest = _bounds(vectors, tree.centres, tree.radii, norm2)
                    hits = []
                    for i, row in enumerate(some.select(["query", "label", "windows"]).to_pylist()):
                        found = _search(tree, leaves, ids, vectors[i], fitting[row["label"]], row["windows"], most, lowest[i].tolist(), highest[i].tolist())
                        hits += [(row["query"], place, -score, vec_id) for place, rows_ in enumerate(found) for score, vec_id in rows_]
                    out.append(np.array(hits, np.int64).reshape(-1, 4))
            return pa.table(dict(zip(["query", "place", "score", "vec_id"], np.concatenate(out).T.copy(), strict=True)))

        key = ["pivot", "part", "group"]
        schema = "pivot bigint, part bigint, group int, query bigint, vector array<int>, label int, windows array<array<bigint>>"
        dealt = queries.select("query", "vector", "label", "windows").repartition(self.queries // (5 * COMPARED) + 1, "query")
        sent = dealt.mapInArrow(route, schema)
        found = self.blocks.groupBy(*key).cogroup(sent.groupBy(*key)).applyInArrow(search, "query bigint, place bigint, score bigint, vec_id bigint")
        best = Window.partitionBy("query", "place").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= most)


def _usable(rows: DataFrame, scale: float) -> DataFrame:
    """Rows with a label and a whole vector, its components scaled and rounded down."""
    bad = F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True)) | x.isNull())
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    whole = rows.filter("vec_id is not null and label is not null and embedding is not null").filter(~bad)
    return whole.select("vec_id", F.col("label").cast("int").alias("label"), scaled.alias("vector"), "anchor")


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90), scale: float = 256.0) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id`` and both scores.

    ``rows`` has ``vec_id`` (bigint, without repeats), ``embedding`` and
    ``label`` (int); ``anchors`` says which rows are anchors. Components are
    multiplied by ``scale`` and rounded down, so that scores are whole numbers
    and the same in any order of addition. An anchor's positives are the first
    other rows of its label by score, ties by smaller id. For each, the first
    rows of other labels follow whose score is within ``window``, in per cent
    of the positive's. Both are all there are, if fewer. A positive of
    negative score has no such rows. Rows with a null id, label, vector or
    component, or one that isn't finite, take no part; a shorter vector ends
    in zeros. Other columns are left out.
    """
    spark = rows.sparkSession
    usable = _usable(rows.select("vec_id", "label", "embedding", F.coalesce(anchors, F.lit(False)).alias("anchor")), scale)
    norm = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    size, shortest, norm2 = usable.agg(F.max(F.size("vector")), F.min(F.size("vector")), F.max(norm)).first()
    if (norm2 or 0) >= EXACT:
        raise ValueError(f"components are too large for exact scores at a scale of {scale}")
    size, norm2 = max(size or 1, 1), norm2 or 0.0
    vector = F.col("vector").cast("array<int>")
    if shortest != size:
        vector = F.slice(F.concat(vector, F.array_repeat(F.lit(0), size)), 1, size)
    keyed = usable.withColumn("vector", vector)

    # More copies than are asked for cannot be among the first.
    most = max(positives + 1, negatives)
    of_copies = Window.partitionBy("vector", "label").orderBy("vec_id")
    few = keyed.withColumn("copy", F.row_number().over(of_copies)).filter(F.col("copy") <= most)
    candidates = stored(few.groupBy("vector", "label").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), spark, "distinct-vectors")

    asking = stored(keyed.filter("anchor").select("vec_id", F.struct("vector", "label").alias("key")), spark, "anchors")
    queries = stored(asking.groupBy("key").agg(F.min("vec_id").alias("query"), F.count("*").alias("n")), spark, "distinct-anchors")
    index = _Index(candidates, size, norm2, queries.count())
    ask = queries.select("query", "key.vector", "key.label")
    whole = F.array(F.array(F.lit(-(2**62)), F.lit(2**62)))
    near = index.first(ask.withColumn("windows", whole), positives + 1, same=True)
    near = stored(near.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("near")), spark, "positives")

    low, high = (lambda p: F.ceil(p * window[0] / F.lit(100))), (lambda p: F.floor(p * window[1] / F.lit(100)))
    scores = F.filter(F.array_distinct(F.transform("near", lambda x: x["score"])), lambda p: p >= 0)
    asked = ask.join(near, "query").withColumn("scores", scores)
    windows = F.transform("scores", lambda p: F.array(low(p), high(p)))
    far = index.first(asked.withColumn("windows", windows), negatives, same=False)
    far = far.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "rank", "vec_id", "score"))).alias("far"))
    results = asked.join(far, "query").select("query", "near", "scores", "far")

    named = lookup(asking, queries.select("key", "query", "n"), "key").select(F.col("vec_id").alias("anchor_id"), "query")
    results = stored(results.join(queries.select("query", "n"), "query"), spark, "negatives")
    chosen = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("anchor_id")), 1, positives)
    pairs = lookup(named, results, "query").select("anchor_id", "scores", "far", F.explode(chosen).alias("positive"))
    fitting = F.filter("far", lambda x: F.get("scores", x["place"].cast("int")) == F.col("positive.score"))
    return pairs.select("anchor_id", "positive", F.explode(fitting).alias("negative")).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        "negative.rank",
        F.col("negative.vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
