"""Text columns shared by the corpus operators."""

from __future__ import annotations

import functools
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.workspace import run_folder

#: A word is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def own_columns(*names: str) -> Callable:
    """For an operator that adds the columns ``names`` on its way: columns of ``docs`` with these names pass through it untouched."""

    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            given = {name: f"{name} as given" for name in docs.columns if name.lower() in names}
            if not given:
                return operator(docs, *args, **options)
            return operator(docs.withColumnsRenamed(given), *args, **options).withColumnsRenamed({new: old for old, new in given.items()})

        return run

    return wrap


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged; null is empty text."""
    text = F.coalesce(text, F.lit(""))
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def words(text: Column) -> Column:
    """The words of ``text`` in order; null has none."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def stored(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Cuts the lineage, survives lost executors, and lets Spark know the real
    size of the table when it picks a join.
    """
    path = run_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bits of the table that ``marked`` looks keys up in: 2 MB.
KEY_SLOTS = 1 << 24


def marked(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with ``marked``, false where ``key`` (a hash) is surely not in the only column of ``keys``.

    The keys set bits in a table of fixed size, which every task gets, so rows
    can be told apart before a join without moving them. The more keys there
    are, the more rows are marked for nothing.
    """
    slot = lambda hashed: F.pmod(hashed, F.lit(KEY_SLOTS)) + 1  # slots are counted from 1
    bits = keys.select(slot(F.col(keys.columns[0])).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("_part"))
    table = bits.agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("_bits"))
    at = F.bitmap_bit_position(slot(key))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    found = rows.join(F.broadcast(table), F.bitmap_bucket_number(slot(key)) == F.col("_part"), "left")
    return found.select(*rows.columns, is_set.alias("marked"))


#: A key with more than one in so many rows is looked up apart, so at most this many keys are.
FREQUENT_PART = 1000


def lookup(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """``rows`` with the columns that ``values`` has for their ``key``; ``n`` there is how many rows have the key.

    A key has at most one row in ``values``; rows whose key has none are left
    out. The few frequent keys are broadcast, so that their rows stay where
    they are; the others are joined by key.
    """
    total = values.agg(F.sum("n")).first()[0] or 0
    named = values.withColumnRenamed(key, "_key")
    frequent = F.broadcast(named.filter(F.col("n") * FREQUENT_PART > total))
    same = F.col(key).eqNullSafe(F.col("_key"))
    apart = rows.join(frequent, same)
    others = rows.join(frequent.select("_key"), same, "left_anti").join(named.filter(F.col("n") * FREQUENT_PART <= total), same)
    return apart.unionByName(others).drop("_key", "n")
