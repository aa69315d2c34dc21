"""Quality rules for documents, as a cascade that stops at the first rule a document breaks.

Counts of words, symbols and repetitions are taken of every document. The rules are then asked
one after another, each only about documents that broke none before it. A sample tells what each
rule costs and how many documents it rejects; rules that reject most for their cost come first.
The order decides the time alone: a document is kept if it breaks no rule at all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from time import perf_counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.lookup import sums
from ledgerflow.llm.storage import written
from ledgerflow.llm.words import SPACES, Words, mixed, slices, split_words

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
AS_WRITTEN = np.arange(256, dtype=np.uint8)
LINE_ENDS = AS_WRITTEN == ord("\n")
SYMBOLS = np.isin(AS_WRITTEN, [*b"#*$%&|<>"])
CAPITALS = np.isin(AS_WRITTEN, [*range(ord("A"), ord("Z") + 1)])
#: ASCII letters and all bytes of characters beyond ASCII.
LETTERS = np.array([i >= 128 or chr(i).isalpha() for i in range(256)])
NOT_LETTERS = ~LETTERS


def in_texts(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums over the words (or lines) of each text."""
    return sums(values.astype(np.float64), first).astype(np.int64)


def in_words(marked: np.ndarray, words: Words) -> np.ndarray:
    """How many bytes of each word are marked."""
    before = np.zeros(len(words.data) + 1, np.int64)
    np.cumsum(marked, out=before[1:])
    return before[words.end] - before[words.begin]


def by_text(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mixed(hashes + np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first)))


def counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Per text: words, their code points, symbols, lines with a word that repeat an earlier one, and
    words inside runs of three words that occur twice or more."""
    words = split_words(texts, SPACES, AS_WRITTEN)
    lines = split_words(texts, LINE_ENDS, AS_WRITTEN)
    written = in_words(~SPACES[lines.data], lines) > 0
    new = np.zeros(len(lines.hashes), bool)
    new[np.unique(by_text(lines.hashes, lines.first), return_index=True)[1]] = True

    repeated = np.zeros(len(words.hashes) + 1, np.int64)
    if len(words.hashes) > 2:
        keys = by_text(words.hashes, words.first)
        runs = mixed(mixed(keys[:-2] + np.uint64(1)) + mixed(keys[1:-1] + np.uint64(3)) + mixed(keys[2:] + np.uint64(5)))
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        at = np.flatnonzero(text[:-2] == text[2:])
        _, place, times = np.unique(runs[at], return_inverse=True, return_counts=True)
        at = at[times[place] > 1]
        np.add.at(repeated, at, 1)
        np.add.at(repeated, at + 3, -1)
    found = [
        np.ones(len(words.hashes)), in_words((words.data & 0xC0) != 0x80, words), in_words(SYMBOLS[words.data], words),
    ]
    return dict(zip(COUNTS, [
        *(in_texts(x, words.first) for x in found), in_texts(written & ~new, lines.first), in_texts(np.cumsum(repeated)[:-1] > 0, words.first),
    ], strict=True))


def too_short_or_repetitive(found: dict[str, np.ndarray]) -> np.ndarray:
    """Texts of fewer than 50 words, and those with more than half of their words in repeated runs."""
    return (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])


@dataclass(frozen=True)
class Rule:
    """``broken`` gets texts and their counts, and tells which texts break the rule."""

    name: str
    broken: Callable[[pa.Array, dict[str, np.ndarray]], np.ndarray]


def _word_length(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
    return (found["word_chars"] < 3 * found["n_words"]) | (found["word_chars"] > 10 * found["n_words"])


def _symbols(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
    return 10 * found["n_symbols"] > found["n_words"]


def _repeated_lines(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
    lines = split_words(texts, LINE_ENDS, AS_WRITTEN)
    return 2 * found["n_dup_lines"] > in_texts(in_words(~SPACES[lines.data], lines) > 0, lines.first)


def _few_letters(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
    words = split_words(texts, SPACES, AS_WRITTEN)
    return 100 * in_texts(in_words(LETTERS[words.data], words) > 0, words.first) < 80 * found["n_words"]


def _capitals(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
    words = split_words(texts, NOT_LETTERS, AS_WRITTEN)
    capital = in_texts(in_words(CAPITALS[words.data], words), words.first)
    return 2 * capital > in_texts(in_words((words.data & 0xC0) != 0x80, words), words.first)


def _stutter(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
    words = split_words(texts, SPACES, AS_WRITTEN)
    keys = by_text(words.hashes, words.first)
    same = np.zeros(len(keys), bool)
    same[1:] = keys[1:] == keys[:-1]
    return 5 * in_texts(same, words.first) > found["n_words"]


def _cut_lines(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
    lines = split_words(texts, LINE_ENDS, AS_WRITTEN)
    ends = [lines.data[np.maximum(lines.end - i, 0)] for i in (1, 2, 3)]
    dots = (ends[0] == ord(".")) & (ends[1] == ord(".")) & (ends[2] == ord("."))
    character = (ends[0] == 0xA6) & (ends[1] == 0x80) & (ends[2] == 0xE2)
    return 10 * in_texts(dots | character, lines.first) > 3 * np.diff(lines.first)


#: A document is rejected if its words have under 3 or over 10 characters on average; if it has a symbol
#: for every ten words; if over half of its lines repeat earlier ones; if under 80 % of its words hold a
#: letter; if over half of its letters are capitals; if every fifth word repeats the one before it; or if
#: over 30 % of its lines end in dots that stand for more.
RULES = (
    Rule("cut_lines", _cut_lines), Rule("stutter", _stutter), Rule("capitals", _capitals),
    Rule("few_letters", _few_letters), Rule("repeated_lines", _repeated_lines), Rule("symbols", _symbols), Rule("word_length", _word_length),
)


def toxic_words(documents: DataFrame, labels: DataFrame, texts: int = 20_000, limit: int = 5000) -> DataFrame:
    """Words that tell toxic texts from others: ``word``, ``toxic`` and ``others`` (texts with it) and ``g2``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; rows where one is null are left out, and a document
    with both is toxic). About ``texts`` labelled documents are read, chosen by a hash of their id; equal
    texts count once. A toxic text counts for a word that makes up over one in 500 of its words. The word must
    be 20 times as frequent among toxic texts as among others, and chance must hardly explain that: ``g2``,
    the log-likelihood ratio, is 30 or more. For ``g2``, toxic texts in which the same word stands before it
    count once, so copies of one text don't make its words toxic. The ``limit`` words with the highest ``g2``
    are returned; none without toxic texts.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    share = min(1.0, texts / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    read = documents.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    read = written(read.groupBy("text").agg(F.max("toxic").alias("toxic")), "labelled")
    sizes = {r.toxic: r["count"] for r in read.groupBy("toxic").count().collect()}
    toxic, others = sizes.get(True, 0), max(1, sizes.get(False, 0))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), NOT_LETTERS)
            lengths = np.diff(words.first)
            text = np.repeat(np.arange(len(lengths)), lengths)
            _, at, times = np.unique(by_text(words.hashes, words.first), return_index=True, return_counts=True)
            marked = batch.column("toxic").to_numpy(zero_copy_only=False)[text[at]]
            counted = ~marked | (500 * times > lengths[text[at]])
            at, marked = at[counted], marked[counted]
            before = np.where(at > words.first[text[at]], words.hashes[at - 1], 0).astype(np.uint64).view(np.int64)
            found = pa.array([words.word(i).decode(errors="replace") for i in at], pa.string())
            yield pa.RecordBatch.from_arrays([found, pa.array(before, mask=~marked), pa.array(marked.astype(np.int64))], ["word", "before", "toxic"])

    places = read.mapInArrow(count, "word string, before long, toxic long").groupBy("word", "before").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("others"),
    )
    counts = places.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("others").alias("others"), F.count("before").alias("places"))

    def surprise(n: str, size: int) -> Column:
        expected = (F.col("places") + F.col("others")) * size / (toxic + others)
        return F.when(F.col(n) > 0, F.col(n) * F.log(F.col(n) / expected)).otherwise(0.0)

    telling = (F.col("toxic") * others >= F.col("others") * 20 * toxic) & (F.col("g2") >= 30)
    return (
        counts.where("toxic > 0").withColumn("g2", 2 * (surprise("places", toxic) + surprise("others", others))).where(telling)
        .orderBy(F.desc("g2"), "word").limit(limit).select("word", "toxic", "others", "g2")
    )


def toxic_rule(words: Sequence[str]) -> Rule:
    """Rejects texts in which over one in 500 words is one of ``words``."""
    listed = split_words(pa.array(words, pa.string()), NOT_LETTERS).hashes

    def broken(texts: pa.Array, found: dict[str, np.ndarray]) -> np.ndarray:
        words = split_words(texts, NOT_LETTERS)
        return 500 * in_texts(np.isin(words.hashes, listed), words.first) > np.diff(words.first)

    return Rule("toxic", broken)


def measure_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 5000) -> DataFrame:
    """What each rule costs and rejects, on about ``sample`` documents: ``rule`` (its place in ``rules``),
    ``seconds``, ``rejected`` and ``asked``. Documents that fail before the rules aren't asked about."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            found = counts(texts)
            asked = np.flatnonzero(~too_short_or_repetitive(found))
            texts, found = texts.take(pa.array(asked)), {name: x[asked] for name, x in found.items()}
            rows = []
            for i, rule in enumerate(rules):
                start = perf_counter()
                rejected = int(rule.broken(texts, found).sum())
                rows.append((i, perf_counter() - start, rejected, len(asked)))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows, strict=True)], ["rule", "seconds", "rejected", "asked"])

    share = min(1.0, sample / max(1, documents.count()))
    some = documents.select("text").sample(share, seed=1) if share < 1 else documents.select("text")
    measured = some.mapInArrow(measure, "rule long, seconds double, rejected long, asked long")
    return measured.groupBy("rule").agg(*(F.sum(x).alias(x) for x in ("seconds", "rejected", "asked")))


def ordered_rules(documents: DataFrame, rules: Sequence[Rule] = RULES, sample: int = 5000) -> list[Rule]:
    """The rules by how many documents they reject for their cost, best first."""
    worth = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in measure_rules(documents, rules, sample).collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: (-worth.get(i, 0.0), i))]


def apply_rules(documents: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """All columns and, replacing columns of these names: ``n_words`` (between white space), ``word_chars``
    (their code points), ``n_symbols`` (``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in runs of three that occur twice or more), ``base_failed``
    (under 50 words, or over half of them in such runs) and ``kept`` (neither that nor a rule is broken).

    ``rules`` are asked in the order given; by default it is ``RULES`` in the order that pays best on a
    sample. A null or empty text has no words and is not kept.
    """
    rules = ordered_rules(documents) if rules is None else rules

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            found = counts(texts)
            failed = too_short_or_repetitive(found)
            alive = np.flatnonzero(~failed)
            for rule in rules:
                if len(alive):
                    alive = alive[~rule.broken(texts.take(pa.array(alive)), {name: x[alive] for name, x in found.items()})]
            kept = np.zeros(len(texts), bool)
            kept[alive] = True
            columns = [*batch.columns, *(pa.array(found[name]) for name in COUNTS), pa.array(failed), pa.array(kept)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, *COUNTS, "base_failed", "kept"])

    rows = documents.drop(*COUNTS, "base_failed", "kept")
    made = [*(T.StructField(name, T.LongType()) for name in COUNTS), T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
    return rows.mapInArrow(judge, T.StructType([*rows.schema, *made]))
