"""Quality rules: repetition within a document, and lines that many documents of one host share."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.text import WORD, lower_ascii, own_columns, stored, words

#: Characters that mark leftover markup or code when they are frequent.
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the rules.

    A line is boilerplate on a host when more than ``min_documents`` distinct
    documents of the host hold it, however many the host has. On a small host
    more than ``few_documents`` are enough if they are more than ``max_share``
    of its distinct documents. A document is depleted when boilerplate lines
    hold more than ``max_removed`` of its words.
    """

    min_words: int = 50
    max_repeated: float = 0.5
    min_documents: int = 20
    few_documents: int = 5
    max_share: float = 0.1
    max_removed: float = 0.5


def _repeated_words(grams: Column) -> Column:
    """Words covered by three-word windows whose hash occurs twice or more in ``grams``."""
    ranked = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        same = lambda p, k: F.coalesce(p["g"] == F.get(pairs, k)["g"], F.lit(False))
        return F.sort_array(F.transform(F.filter(pairs, lambda p, k: same(p, k - 1) | same(p, k + 1)), lambda p: p["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, k: F.least(F.lit(3), F.get(at, k + 1) - p))
        return F.aggregate(steps, F.lit(0).cast("bigint"), lambda total, n: total + n)

    found = F.transform(F.array(ranked), starts)
    return F.transform(found, covered)[0]


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Null text has no words. Lines without a word are never duplicates.
    """
    text = F.coalesce("text", F.lit(""))
    three = F.transform(
        F.expr("slice(_words, 1, greatest(size(_words) - 2, 0))"),
        lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)),
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    counted = (
        docs.drop(*names)
        .withColumns({"_words": words(F.col("text")), "_lines": lines})
        .withColumns({
            "n_words": F.size("_words").cast("bigint"),
            "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_grams": three,
        })
        .withColumn(
            "n_repeat_words",
            F.when(F.size(F.array_distinct("_grams")) == F.size("_grams"), F.lit(0).cast("bigint")).otherwise(_repeated_words(F.col("_grams"))),
        )
    )
    # As the output of a generator the figures are computed once; a filter on them would otherwise repeat every step.
    others = [name for name in counted.columns if name not in (*names, "_words", "_lines", "_grams")]
    return counted.select(*others, F.inline(F.array(F.struct(*names))))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _plain(line: Column) -> Column:
    """``line`` without regard to A-Z case, its words one space apart; empty for a line without a word."""
    return F.trim(F.regexp_replace(lower_ascii(line), r"[\x20\x09-\x0D]+", " "))


def _key(plain: Column) -> Column:
    """Hash of a plain line; null for an empty one."""
    return F.when(plain != "", F.xxhash64(plain))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the keys of its host and its text; copies of a text share theirs."""
    return docs.withColumns({"_host": F.coalesce("source", F.lit("")), "_doc": F.xxhash64(F.coalesce("text", F.lit("")))})


def _plain_lines(docs: DataFrame) -> DataFrame:
    """The keys of every text, and its ``_plain`` lines, so that each line is made plain once."""
    return _keyed(docs).select("_host", "_doc", F.transform(_lines(F.col("text")), _plain).alias("_plain"))


def _document_lines(docs: DataFrame) -> DataFrame:
    keys = F.array_distinct(F.transform("_plain", _key))
    return _plain_lines(docs).select("_host", "_doc", F.explode(keys).alias("_line")).filter("_line is not null")


def _counted_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: its key ``_line``, its place ``_at`` in the text and its number of words ``_n``."""
    n = lambda plain: F.octet_length(plain) - F.octet_length(F.replace(plain, F.lit(" "), F.lit(""))) + 1
    lines = F.transform("_plain", lambda plain, at: F.struct(_key(plain).alias("_line"), at.alias("_at"), n(plain).alias("_n")))
    return _plain_lines(docs).select("_host", "_doc", F.inline(lines)).filter("_line is not null")


def boilerplate_lines(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``(_host, _line)`` keys of the lines above a limit; copies of one text count as one document."""
    lines = _document_lines(docs).distinct().groupBy("_host", "_line").agg(F.count("*").alias("n"))
    hosts = _keyed(docs).select("_host", "_doc").distinct().groupBy("_host").agg(F.count("*").alias("documents"))
    shared = lines.filter(F.col("n") > min(rules.few_documents, rules.min_documents)).join(hosts, "_host")
    return shared.filter((F.col("n") > rules.min_documents) | (F.col("n") > rules.max_share * F.col("documents"))).select("_host", "_line")


@own_columns("_host", "_doc", "_drop", "_gone", "_words", "_lines", "_grams")
def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """``docs`` with its statistics, ``base_failed``, ``clean_text``, ``removed_words`` and ``kept``.

    ``base_failed`` marks documents with too few words or too many repeated
    ones. ``clean_text`` is the text without the boilerplate lines of its
    host, which held ``removed_words`` words. A document stays when it passes
    the base rules and is not depleted. A null host counts as an empty one,
    null text as empty. Repeated rows are judged alike. Input columns named
    like an added one are replaced.
    """
    frequent = stored(boilerplate_lines(docs, rules), docs.sparkSession, "boilerplate-lines")
    # The words are counted where the lines are found, so a text only moves where its clean form is asked for.
    # As a set, the lines of copies of one text count once.
    lines = _counted_lines(docs).join(frequent, ["_host", "_line"]).groupBy("_host", "_doc")
    hits = lines.agg(F.collect_set("_line").alias("_drop"), F.collect_set(F.struct("_at", "_n")).alias("_gone"))
    stays = lambda line: ~F.coalesce(F.array_contains("_drop", _key(_plain(line))), F.lit(False))
    clean = F.when(F.col("_drop").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(_lines(F.col("text")), stays), "\n"))
    removed = F.aggregate("_gone", F.lit(0).cast("bigint"), lambda total, line: total + line["_n"])
    return (
        text_statistics(_keyed(docs))
        .withColumn("base_failed", (F.col("n_words") < rules.min_words) | (F.col("n_repeat_words") > rules.max_repeated * F.col("n_words")))
        .join(hits, ["_host", "_doc"], "left")
        .withColumn("clean_text", clean)
        .withColumn("removed_words", F.coalesce(removed, F.lit(0).cast("bigint")))
        .withColumn("kept", ~F.col("base_failed") & (F.col("removed_words") <= rules.max_removed * F.col("n_words")))
        .drop("_host", "_doc", "_drop", "_gone")
    )


def quality_report(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: its statistics and the verdict."""
    return judge_quality(docs.select("doc_id", "source", "text"), rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "removed_words"
    )


@own_columns("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "removed_words", "kept")
def keep_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The documents that pass, without the boilerplate lines of their host; ``n_chars`` follows the text where present."""
    judged = judge_quality(docs, rules).filter("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        judged = judged.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return judged.select(docs.columns)
