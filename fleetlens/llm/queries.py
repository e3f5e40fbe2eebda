"""Ready jobs over the stored tables; each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import logging
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import bpe, chat, copies, fingerprints, mixing, neighbours, passages, pseudonyms, quality, unigram
from fleetlens.llm.language_model import score_texts
from fleetlens.sources.tables import read_table


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    return copies.copy_report(read_table(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality.quality_report(read_table(spark, data_dir, "documents"))


def byte_pair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, and the text decoded from them, as digests."""
    return bpe.encoding_report(read_table(spark, data_dir, "documents"), bpe.default_ranks())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document by the unigram vocabulary."""
    return unigram.count_tokens(read_table(spark, data_dir, "documents").select("doc_id", "text"), unigram.default_model()).drop("text")


def chat_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation with repaired roles, rendered for training."""
    return chat.format_chats(read_table(spark, data_dir, "conversations"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms under the session's key.

    Without ``spark.fleetlens.pseudonymKey`` a key is drawn for this run and
    forgotten, so its pseudonyms don't link with those of other runs.
    """
    key = spark.conf.get("spark.fleetlens.pseudonymKey", None)
    if not key:
        logging.getLogger(__name__).warning("spark.fleetlens.pseudonymKey is not set: pseudonyms of this run are linked with no others")
        key = secrets.token_hex(32)
    return pseudonyms.pseudonymise(read_table(spark, data_dir, "documents"), key)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least nine tenths of their three-word shingles."""
    return neighbours.near_groups(read_table(spark, data_dir, "documents"), width=3, percent=90)


def near_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits."""
    return fingerprints.fingerprint_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that occur earlier, as a digest."""
    return passages.repeat_report(read_table(spark, data_dir, "documents"))


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by a model of six sevenths of the documents."""
    learn = F.crc32(F.col("doc_id").cast("string")) % 7 != 2
    return score_texts(read_table(spark, data_dir, "documents"), learn)


#: Share of the tokens that each domain of the labelled documents gets.
DOMAIN_TARGETS = {"good": 0.95, "poor": 0.05, "toxic": 0.0}


def labelled_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text and domain of the labelled documents that the classifier is fitted on."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    labels = read_table(spark, data_dir, "labels").select("doc_id", domain.alias("domain"))
    return mixing.sample_labelled(read_table(spark, data_dir, "documents"), labels)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to use every document so that the domains get their shares of the tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return mixing.document_rates(docs, labelled_domains(spark, data_dir), DOMAIN_TARGETS)
