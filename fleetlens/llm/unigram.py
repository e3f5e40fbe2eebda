"""Count the pieces of the best unigram segmentation, without building it.

An Aho-Corasick automaton lists the vocabulary pieces that end at each
character; dynamic programming keeps the best score up to there and its number
of pieces. On equal scores the longest last piece wins, as in the common
unigram tokenizers. Scores start anew at each word, so long texts lose no
precision.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
#: How far below the worst piece a character outside the vocabulary scores.
UNKNOWN_PENALTY = 10.0
#: Words whose counts a task remembers at once.
REMEMBERED = 500_000


class PieceCounter(dict):
    """Number of pieces by word, for a vocabulary of pieces with scores.

    A character outside the vocabulary counts as one piece per UTF-8 byte.
    """

    def __init__(self, pieces: list[tuple[str, float]]):
        super().__init__()
        # No piece has a space mark after another character, so every best segmentation breaks before one.
        self.by_word = not any(regex.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in pieces)
        self.words = regex.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+").findall
        self.unknown = min(score for _, score in pieces) - UNKNOWN_PENALTY
        self.single = {piece for piece, _ in pieces if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for piece, score in pieces:
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()

    def __missing__(self, word: str) -> int:
        best, pieces = [0.0] + [float("-inf")] * len(word), [0] * (len(word) + 1)
        done = 0

        def skip(to: int) -> None:
            """Give each character before ``to`` its chance as an unknown one, after all pieces that end there."""
            nonlocal done
            while done < to:
                if word[done] not in self.single and best[done] + self.unknown > best[done + 1]:
                    best[done + 1] = best[done] + self.unknown
                    pieces[done + 1] = pieces[done] + len(word[done].encode())
                done += 1

        for last, (length, score) in self.automaton.iter(word):
            skip(last)
            start = last + 1 - length
            if best[start] + score > best[last + 1]:
                best[last + 1] = best[start] + score
                pieces[last + 1] = pieces[start] + 1
        skip(len(word))
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = pieces[-1]
        return pieces[-1]

    def count(self, text: str | None) -> int:
        """Pieces of ``text`` with a space mark before it and for each of its spaces; 0 for null or empty text."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        return sum(map(self.__getitem__, self.words(text))) if self.by_word else self[text]


def load_pieces(model: bytes) -> list[tuple[str, float]]:
    """The ordinary pieces of a SentencePiece model and their scores."""
    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    special = lambda i: vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i) or vocabulary.is_unused(i)
    return [(vocabulary.id_to_piece(i), vocabulary.get_score(i)) for i in range(vocabulary.get_piece_size()) if not special(i)]


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each text's best segmentation by the pieces of a model file.

    Other columns pass through; an input column ``n_tokens`` is replaced.
    """
    docs = docs.drop("n_tokens")
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(bytes(spark.read.format("binaryFile").load(model_path).first().content))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(load_pieces(model.value))
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(counts, pa.int64())], [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("n_tokens", T.LongType())]))


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
