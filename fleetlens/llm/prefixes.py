"""The trie of the openings that conversations share, with what a prompt cache would save on them.

Every distinct sequence of first turns is a node. Conversations are first grouped
by blocks of turns: a block ends in a digest of all turns up to there, so equal
digests mean equal openings, and one conversation can speak for its whole group.
Only blocks that begin alike and end differently are then compared turn by turn.

Each node has an owner, the smallest conversation that passes it, and a
conversation owns the end of its path. So sums over a subtree follow from two
numbers per conversation: the words before its own part, and whether that part
ends in a leaf. Nothing is walked level by level, however long conversations are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.text import lookup, stored, words

#: Turns of a block.
BLOCK = 4
#: Conversation ids that differ only in so many last bits are listed together.
LIST_BITS = 12


def _both(one: Column, two: Column) -> Column:
    """A digest of two halves combined; combining twice undoes it."""
    return F.struct(*(one[half].bitwiseXOR(two[half]).alias(half) for half in "ab"))


def _steps(turns: DataFrame, block: int) -> DataFrame:
    """Each turn with its ``depth`` and the digests of the openings up to it, ``before`` it and at the ``start`` of its block."""
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    read = turns.select("conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"), F.size(words(text)).alias("words"))
    ordered = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    read = read.withColumn("depth", F.row_number().over(ordered).cast("bigint"))
    # The place is part of a turn's digest, so the order of combining doesn't matter.
    own = F.struct(F.xxhash64(F.lit(1), "depth", "x", "y").alias("a"), F.xxhash64(F.lit(2), "depth", "y", "x").alias("b"))
    in_order = Window.partitionBy("conv_id").orderBy("depth")
    here = lambda column: column.over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    read = read.withColumn("own", own).select(
        "conv_id",
        "depth",
        "own",
        "words",
        (here(F.sum("words")) - F.col("words")).alias("words_before"),
        F.struct(here(F.bit_xor("own.a")).alias("a"), here(F.bit_xor("own.b")).alias("b")).alias("opening"),
        F.lead("depth").over(in_order).isNull().alias("last"),
    )
    cut = F.last(F.when(F.col("depth") % block == 0, F.col("opening")), ignorenulls=True)
    return read.withColumn("before", _both(F.col("opening"), F.col("own"))).withColumn("start", cut.over(in_order.rowsBetween(Window.unboundedPreceding, -1))).drop("own")


def _nodes(steps: DataFrame, own_parts: DataFrame | None, block: int) -> DataFrame:
    """Every node below the root: its members' number and smallest, and, given ``own_parts``, the sums over its subtree."""
    ends = steps.filter((F.col("depth") % block == 0) | F.col("last"))
    if own_parts is None:
        ends = ends.withColumns({"shared": F.lit(0).cast("bigint"), "leaf": F.lit(0).cast("bigint")})
    else:
        ends = ends.join(own_parts, "conv_id")
    groups = ends.groupBy("start", "opening", F.ceil(F.col("depth") / block).alias("number")).agg(
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
        F.sum("leaf").alias("n_leaves"),
        F.sum("shared").alias("shared"),
        F.min_by("shared", "conv_id").alias("own_shared"),
    )
    siblings = groups.groupBy(F.col("start").alias("_start"), F.col("number").alias("_number")).agg((F.count("*") > 1).alias("diverge"))
    groups = groups.join(siblings, F.col("start").eqNullSafe(F.col("_start")) & (F.col("number") == F.col("_number"))).drop("start", "opening", "_start", "_number")
    # All but the smallest member share their words at least to the end of the block.
    saved = F.col("shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("words_before") + F.greatest(F.col("own_shared") - F.col("words_before"), F.lit(0))
    turns = (
        steps.select("conv_id", "depth", "opening", "before", "words_before", F.ceil(F.col("depth") / block).alias("number"))
        .join(groups, ["conv_id", "number"])
        .select("opening", "before", "depth", "words_before", "conv_id", "n_convs", "n_leaves", saved.alias("saved_tokens"), "diverge")
    )
    sums = [F.min("conv_id").alias("conv_id"), *(F.sum(name).alias(name) for name in ("n_convs", "n_leaves", "saved_tokens"))]
    refined = turns.filter("diverge").groupBy("opening", "before", "depth", "words_before").agg(*sums)
    return turns.filter(~F.col("diverge")).drop("diverge").unionByName(refined)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids of the conversations that end at each ``opening``, joined by commas.

    Ids are listed in short stretches first; a node's stretches are then read one after the other.
    """
    lists = ends.groupBy("opening", F.shiftright("conv_id", LIST_BITS).alias("stretch")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, seen = None, hashlib.sha256()
        result = lambda rows: pa.RecordBatch.from_arrays([pa.array([x[i] for x in rows], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], ["a", "b", "ends_sha256"])
        for batch in batches:
            done = []
            for a, b, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (a, b) != now:
                    if now is not None:
                        done.append((*now, seen.hexdigest()))
                    now, seen = (a, b), hashlib.sha256(ids.encode())
                else:
                    seen.update(b"," + ids.encode())
            yield result(done)
        if now is not None:
            yield result([(*now, seen.hexdigest())])

    dealt = lists.select("opening.a", "opening.b", "stretch", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "stretch")
    found = dealt.select("a", "b", "ids").mapInArrow(digest, "a bigint, b bigint, ends_sha256 string")
    return found.select(F.struct("a", "b").alias("opening"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block: int = BLOCK) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A conversation is its turns in the order of ``turn``, null first; turns of
    one number are ordered by a digest of their content, and repeated rows are
    separate turns. Null role and text are empty. ``conversations`` may list
    more ``conv_id``s, which have no turns. Columns of a node: ``conv_id``, the
    smallest conversation that begins with it, ``depth`` in turns,
    ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in its subtree, itself included),
    ``saved_tokens`` (words that conversations repeat after the first of each
    node in the subtree), and ``ends_sha256`` of the conversations that end
    there. No conversations give no rows. Other columns are left out;
    ``conv_id`` is a bigint without nulls. One conversation is ordered by one
    task, which spills to disk if it must.
    """
    spark = turns.sparkSession
    steps = stored(_steps(turns, block), spark, "openings")
    root = F.struct(F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"))
    lengths = steps.filter("last").select("conv_id", "opening", (F.col("words_before") + F.col("words")).alias("all_words"))
    if conversations is not None:
        without = conversations.select(F.col("conv_id").cast("bigint")).distinct().join(lengths.select("conv_id"), "conv_id", "left_anti")
        lengths = lengths.unionByName(without.select("conv_id", root.alias("opening"), F.lit(0).cast("bigint").alias("all_words")))
    lengths = stored(lengths, spark, "conversation-ends")

    first = stored(_nodes(steps, None, block).select("opening", "before", "conv_id", "words_before"), spark, "owners")
    children = stored(first.groupBy(F.col("before").alias("opening")).agg(F.count("*").alias("n_children")), spark, "children")
    childless = first.join(children, "opening", "left").withColumn("leaf", F.col("n_children").isNull().cast("bigint"))
    owned = childless.groupBy("conv_id").agg(F.min("words_before").alias("shared"), F.max("leaf").alias("leaf"))
    own_parts = stored(
        lengths.join(owned, "conv_id", "left").select("conv_id", F.coalesce("shared", "all_words").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf")),
        spark,
        "own-parts",
    )

    top = own_parts.agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.greatest(F.sum("leaf"), F.lit(1)).alias("n_leaves"), F.sum("shared").alias("saved_tokens")
    ).filter("n_convs > 0")
    top = top.select(root.alias("opening"), F.lit(None).cast("struct<a:bigint,b:bigint>").alias("before"), F.lit(0).cast("bigint").alias("depth"), "*")
    below = _nodes(steps, own_parts, block).drop("words_before")
    nodes = below.unionByName(top).join(children, "opening", "left").join(_end_digests(lengths.select("opening", "conv_id")), "opening", "left")
    nodes = stored(nodes, spark, "trie")

    parents = nodes.filter("n_children > 0").select(F.col("opening").alias("before"), F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("n"))
    with_parent = lookup(nodes.filter("before is not null"), parents, "before")
    without_parent = nodes.filter("before is null").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return with_parent.unionByName(without_parent).select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).alias("n_children"),
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
