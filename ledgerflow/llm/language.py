"""Language of texts, from words first and from parts of words where a word is unknown.

A known word counts by the logarithm of its frequency in each language. An unknown one counts
by the longest of its character n-grams that are known, five characters down to one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.lookup import Lookup, sums
from ledgerflow.llm.storage import written
from ledgerflow.llm.words import slices

WORD = re.compile(r"[^\W\d_]+")
LONGEST = 5
UNKNOWN = "und"


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word, with its ends marked if they are longer than a character."""
    word = f" {word} " if size > 1 else word
    return [word[i : i + size] for i in range(len(word) - size + 1)]


@dataclass
class LanguageModel:
    """Log frequency by language of words (size 0) and n-grams, as rows of ``scores``; ``rows`` finds them by size and text."""

    languages: list[str]
    rows: list[dict[str, int]]
    scores: np.ndarray


def train_languages(labelled: DataFrame, texts_per_language: int = 2000, features: int = 20_000) -> LanguageModel:
    """Learn from rows with ``text`` and ``lang``; those where one is null are left out.

    At most about ``texts_per_language`` texts of each language are read, chosen by a hash of the
    text, so that the order and the partitions of the rows don't matter; equal ones count once. The
    ``features`` most frequent words and n-grams of each size and language are kept, with their
    frequency in all languages, so the model's size doesn't depend on the corpus. Without rows it
    knows no language.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", F.col("lang").cast("string").alias("lang"))
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([], [{}] * (LONGEST + 1), np.zeros((1, 0)))
    shares = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts_per_language / n))))
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found: dict[str, Counter] = {}
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist(), strict=True):
                found.setdefault(lang, Counter()).update(WORD.findall(text.lower()))
            rows = Counter()
            for lang, words in found.items():
                for word, n in words.items():
                    rows[lang, 0, word] += n
                    for size in range(1, LONGEST + 1):
                        for gram in grams(word, size):
                            rows[lang, size, gram] += n
            lang, size, gram = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(gram, pa.string()), pa.array(rows.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "size", "gram", "n"])

    chosen = labelled.where(draw < shares[F.col("lang")]).dropDuplicates(["text", "lang"])
    totals = written(chosen.mapInArrow(count, "lang string, size int, gram string, n long").groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")), "grams")
    place = F.row_number().over(Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram"))
    frequent = totals.withColumn("place", place).where(F.col("place") <= features).select("size", "gram").distinct()
    table = totals.join(frequent, ["size", "gram"]).orderBy("size", "gram", "lang").toArrow()
    return _model(sorted(counts), table)


def _model(languages: list[str], table: pa.Table) -> LanguageModel:
    """The model of counts ``n`` by ``size``, ``gram`` and ``lang``, sorted by these."""
    size, lang, n = (table.column(name).to_numpy() for name in ("size", "lang", "n"))
    grams = table.column("gram").to_pylist()
    new = [i == 0 or grams[i] != grams[i - 1] or size[i] != size[i - 1] for i in range(len(grams))]
    row = np.cumsum(new) - 1
    seen = np.zeros((sum(new), len(languages)))
    seen[row, np.searchsorted(languages, lang.astype(str))] = n
    sizes = size[new].astype(np.int64)
    rows: list[dict[str, int]] = [{} for _ in range(LONGEST + 1)]
    for i in np.flatnonzero(new):
        rows[size[i]][grams[i]] = int(row[i])
    sums_by_size = np.zeros((LONGEST + 1, len(languages)))
    np.add.at(sums_by_size, sizes, seen)
    scores = np.log((seen + 0.5) / (sums_by_size[sizes] + 0.5 * np.bincount(sizes, minlength=1)[sizes][:, None]))
    return LanguageModel(languages, rows, np.vstack([scores, np.zeros(len(languages))]))


class Identifier:
    """Scores texts by a model, and remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.scores = np.zeros((0, len(model.languages) + 1))
        self.words = Lookup(self._learn, self._forget)

    def _forget(self, first: int) -> None:
        self.scores = self.scores[:first]

    def _learn(self, new: list[str]) -> list[str]:
        rows = [self._rows(word) for word in new]
        lengths = np.fromiter(map(len, rows), np.int64, len(rows))
        flat = np.fromiter((i for x in rows for i in x), np.int64, int(lengths.sum()))
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        means = sums(self.model.scores[flat], bounds) / np.maximum(lengths, 1)[:, None]
        self.scores = np.vstack([self.scores, np.column_stack([means, lengths > 0])])
        return new

    def _rows(self, word: str) -> list[int]:
        """The model's rows that count for a word; none if it has no letter."""
        known = self.model.rows
        if not any(map(str.isalpha, word)):
            return []
        if (row := known[0].get(word)) is not None:
            return [row]
        for size in range(LONGEST, 0, -1):
            if found := [known[size][gram] for gram in grams(word, size) if gram in known[size]]:
                return found
        return [len(self.model.scores) - 1]

    def __call__(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its probability."""
        found, bounds = self.words([WORD.findall(text.lower()) if text else [] for text in texts])
        totals = sums(self.scores[found], bounds)
        scores, letters = totals[:, :-1], totals[:, -1] > 0.5
        if not self.model.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        best = scores.argmax(axis=1)
        sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.model.languages[i] if ok else UNKNOWN for i, ok in zip(best, letters, strict=True)], sure * letters


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns, ``lang_pred`` and ``score``, which replace columns of these names.

    ``lang_pred`` is a language of the model, or ``und`` with score 0 where ``text`` is null or
    has no letter. ``score`` is the language's probability, from 0 to 1; a text in which the
    model knows nothing gets its first language with an even share.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(sent.value)
        for batch in slices(batches, "text"):
            languages, scores = identifier(batch.column("text").to_pylist())
            columns = [*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    rows = documents.drop("lang_pred", "score")
    made = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return rows.mapInArrow(identify, T.StructType([*rows.schema, *made]))
