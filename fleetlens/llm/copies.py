"""Exact copies, found by progressive refinement.

Documents are grouped by length, then by a hash of their opening, and the
whole text is hashed only where both agree with another document's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import lower_ascii, marked, own_columns, stored

PREFIX_CHARS = 128


def _shared(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).count().filter("count > 1").select(*keys)


def _size() -> Column:
    return F.octet_length(F.coalesce("text", F.lit("")))


def _opening(prefix_chars: int) -> Column:
    return F.xxhash64(lower_ascii(F.substring("text", 1, prefix_chars)))


def _shared_openings(docs: DataFrame, prefix_chars: int) -> DataFrame:
    """``_size`` and ``_opening`` that several texts have in common."""
    spark = docs.sparkSession
    lengths = stored(_shared(docs.select(_size().alias("_size")), "_size"), spark, "copy-lengths")
    openings = docs.select(_size().alias("_size"), "text").join(lengths, "_size", "left_semi")
    return stored(_shared(openings.select("_size", _opening(prefix_chars).alias("_opening")), "_size", "_opening"), spark, "copy-openings")


@own_columns("_size", "_opening", "_open", "_key", "_keep", "_n", "_rows")
def exact_copies(docs: DataFrame, prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty text. Adds ``keep_id`` (the largest ``doc_id`` of the group),
    ``group_size``, ``kept`` (this row has that id) and ``n_keep`` (rows of
    the group with that id, above 1 only where a document is repeated whole).
    A null ``doc_id`` ranks below every other. Other columns pass through;
    an input column with the name of an added one is replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept", "n_keep")
    return _grouped(docs, _shared_openings(docs, prefix_chars), prefix_chars)


def _grouped(docs: DataFrame, openings: DataFrame, prefix_chars: int) -> DataFrame:
    """``docs`` with the columns of ``exact_copies``, given the openings that texts share."""
    # A text that no other one can equal gets a key of its own, so that no join key is shared by all of them.
    own = F.concat(F.lit("-"), F.xxhash64("doc_id", "_size", "_opening").cast("string"))
    keyed = (
        docs.withColumns({"_size": _size(), "_opening": _opening(prefix_chars)})
        .join(openings.withColumn("_open", F.lit(True)), ["_size", "_opening"], "left")
        .withColumn("_key", F.when(F.col("_open"), F.sha2(lower_ascii(F.col("text")), 256)).otherwise(own))
    )
    groups = (
        keyed.filter("_open")
        .groupBy("_key", "doc_id")
        .agg(F.count("*").alias("n"))
        .groupBy("_key")
        .agg(F.max(F.struct("doc_id", "n")).alias("keep"), F.sum("n").alias("_rows"))
        .filter("_rows > 1")
        .select("_key", F.col("keep.doc_id").alias("_keep"), F.col("keep.n").alias("_n"), "_rows")
    )
    return (
        keyed.join(stored(groups, docs.sparkSession, "copy-groups"), "_key", "left")
        .withColumns({
            "keep_id": _in_group(F.col("_keep"), F.col("doc_id")),
            "group_size": _in_group(F.col("_rows"), F.lit(1).cast("bigint")),
            "n_keep": _in_group(F.col("_n"), F.lit(1).cast("bigint")),
        })
        .withColumn("kept", F.col("keep_id").eqNullSafe(F.col("doc_id")))
        .drop("_key", "_size", "_opening", "_open", "_keep", "_n", "_rows")
    )


def _in_group(value: Column, alone: Column) -> Column:
    return F.when(F.col("_rows").isNotNull(), value).otherwise(alone)


@own_columns("keep_id", "group_size", "kept", "n_keep", "_text", "marked", "_size", "_opening", "_open", "_key", "_keep", "_n", "_rows")
def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, the one with the largest ``doc_id``, with the columns of ``docs``."""
    openings = _shared_openings(docs, PREFIX_CHARS)
    # Most texts open like no other of their length; these are no copies and stay where they are.
    known = marked(docs, F.xxhash64(_size(), _opening(PREFIX_CHARS)), openings.select(F.xxhash64("_size", "_opening")))
    kept = _grouped(known.filter("marked").select(docs.columns), openings, PREFIX_CHARS).filter("kept")
    once = known.filter("not marked").select(docs.columns).union(kept.filter("n_keep = 1").select(docs.columns))
    repeated = kept.filter("n_keep > 1")
    if repeated.isEmpty():
        return once
    return once.union(
        repeated.withColumn("_text", F.sha2(lower_ascii(F.col("text")), 256)).dropDuplicates(["doc_id", "_text"]).select(docs.columns)
    )


def copy_report(docs: DataFrame) -> DataFrame:
    """One row per document: the copy that stays, the size of its group and the SHA-256 of its normalised text."""
    hashed = docs.select("doc_id", "text", F.sha2(lower_ascii(F.col("text")), 256).alias("text_sha256"))
    return exact_copies(hashed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
