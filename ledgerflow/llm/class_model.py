"""Class-based n-gram scores of texts, after Brown.

The most frequent words of the corpus are put into classes by exchange clustering: each word
moves to the class that makes the observed sequence of classes most likely, until few move.
All other words then join the class that fits the contexts they occur in. A word's probability
is that of its class after the class of the word before it, times that of the word within its
class. All counts cover the whole corpus, and every word of it has a class. Tasks hold those of
the most frequent words in memory; the others' are joined, so that any number of them will do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.lookup import sums
from ledgerflow.llm.storage import written
from ledgerflow.llm.words import SPACES, mixed, slices, split_words

#: Stands for the end of a text, which counts as a token.
END = np.uint64(0)
#: Weight of a class's overall frequency in its frequency after another class.
SHRINKAGE = 5.0


def tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text with END after them, and the texts' bounds."""
    words = split_words(batch.column("text"), SPACES)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def token_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, how often it occurs, for every distinct token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            word, n = np.unique(tokens(batch)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def level() -> Column:
    """A count on a logarithmic scale with at most 64,000 levels; small counts have one each."""
    return F.floor(F.log2("n") * 1000)


def most_frequent(counts: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray, int]:
    """At most ``limit`` words with the highest counts, most frequent first, their counts, and the least level among them.

    Words with counts of one level are all in or all out.
    """
    least, total = 64_000, 0
    for at, words in sorted(counts.groupBy(level().alias("level")).agg(F.count("*")).collect(), reverse=True):
        total += words
        if total > limit:
            break
        least = at
    table = counts.where(level() >= least).toArrow()
    words, n = table.column("word").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.lexsort((words, -n))
    return words[order], n[order], least


class Vocabulary:
    """Places of words in a list, from their hashes."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.sorted = words[self.order]

    def places(self, words: np.ndarray) -> np.ndarray:
        """The place of each word, or the list's length where it isn't in the list."""
        if not len(self.sorted):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.sorted, words), len(self.sorted) - 1)
        return np.where(self.sorted[at] == words, self.order[at], len(self.sorted))


def contexts(places: np.ndarray, bounds: np.ndarray, known: int, start: int) -> np.ndarray:
    """For each token the place of the last one before it in its text that is below ``known``; ``start`` if none is."""
    last = np.where(places < known, np.arange(1, len(places) + 1), 0)
    last = np.concatenate([[0], np.maximum.accumulate(last)[:-1]]) if len(places) else last
    inside = last > np.repeat(bounds[:-1], np.diff(bounds))
    return np.where(inside, places[np.maximum(last - 1, 0)], start)


def pair_counts(
    texts: DataFrame, known: np.ndarray, groups: np.ndarray, words: np.ndarray, others: bool = False,
) -> DataFrame:
    """``context``, ``word`` (its hash) and ``n``, how often the word follows the context; parts of ``n`` lie in several rows.

    A context is the number in ``groups`` of the last token before that is in ``known``, whose last
    one is END. Followers are ``words``, which each task counts in an array, and with ``others`` all
    other tokens as well.
    """
    sent = texts.sparkSession.sparkContext.broadcast((known, groups, words))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, groups, words = sent.value
        before, after, start = Vocabulary(known), Vocabulary(words), len(known) - 1
        counts = np.zeros((int(groups.max()) + 1) * len(words), np.int64)

        def rows(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(context), pa.array(word.view(np.int64)), pa.array(n)], ["context", "word", "n"])

        for batch in slices(batches, "text"):
            found, bounds = tokens(batch)
            context, place = groups[contexts(before.places(found), bounds, len(known), start)], after.places(found)
            listed = place < len(words)
            pair, n = np.unique(context[listed] * len(words) + place[listed], return_counts=True)
            counts[pair] += n
            if others and not listed.all():
                context, found = context[~listed], found[~listed]
                _, first, n = np.unique(mixed(found) + context.astype(np.uint64), return_index=True, return_counts=True)
                yield rows(context[first], found[first], n)
        pair = np.flatnonzero(counts)
        if len(pair):
            yield rows(pair // len(words), words[pair % len(words)], counts[pair])

    return texts.select("text").mapInArrow(count, "context long, word long, n long")


def pair_table(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often each of the ``known`` tokens (columns) follows each (rows), with others between them left out."""
    table = pair_counts(texts, known, np.arange(len(known)), known).groupBy("context", "word").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((len(known), len(known)))
    counts[table.column("context").to_numpy(), Vocabulary(known).places(table.column("word").to_numpy().view(np.uint64))] = table.column("n").to_numpy()
    return counts


def word_classes(pairs: DataFrame, known: np.ndarray, groups: np.ndarray, fit: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word in ``pairs``, whose contexts are classes.

    ``known`` words have their class in ``groups``. Any other joins the class (column) in which its
    contexts (rows) have the highest sum of ``fit``.
    """
    by_context = [F.sum(F.when(F.col("context") == i, F.col("n")).otherwise(0)).alias(f"n{i}") for i in range(len(fit))]

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = Vocabulary(known)
        for batch in batches:
            n = np.stack([column.to_numpy() for column in batch.columns[1:]], axis=1)
            place = listed.places(batch.column("word").to_numpy().view(np.uint64))
            own = np.where(place < len(known), np.append(groups, 0)[place], (n @ fit).argmax(axis=1))
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n.sum(axis=1)), pa.array(own)], ["word", "n", "class"])

    return pairs.groupBy("word").agg(*by_context).mapInArrow(choose, "word long, n long, class long")


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange_classes(pairs: np.ndarray, classes: int, sweeps: int = 12) -> np.ndarray:
    """A class for each word, from how often each (row) is followed by each (column).

    Each sweep moves every word to the class with the highest likelihood of class pairs.
    """
    size = len(pairs)
    own = np.arange(size) % max(1, min(classes, size))
    member = np.eye(classes)[own]
    after, before = pairs @ member, (member.T @ pairs).T
    table = member.T @ after
    for _ in range(sweeps):
        moved = 0
        for word in range(size):
            old, same = own[word], pairs[word, word]
            right, left = after[word].copy(), before[word].copy()
            right[old] -= same
            left[old] -= same
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= same
            gain = (xlogx(table + right) - xlogx(table)).sum(axis=1) + (xlogx(table + left[:, None]) - xlogx(table)).sum(axis=0)
            corner = table.diagonal()
            gain += xlogx(corner + right + left + same) - xlogx(corner + right) - xlogx(corner + left) + xlogx(corner)
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain -= xlogx(rows + right.sum() + left + same) - xlogx(rows) + xlogx(columns + left.sum() + right + same) - xlogx(columns)
            new = int(gain.argmax())
            table[new] += right
            table[:, new] += left
            table[new, new] += same
            if new != old:
                moved += 1
                own[word] = new
                after[:, old] -= pairs[:, word]
                after[:, new] += pairs[:, word]
                before[:, old] -= pairs[word]
                before[:, new] += pairs[word]
        if moved <= size // 200:
            break
    return own


@dataclass
class Listed:
    """The most frequent words with their counts and classes; the last class is that of words never seen.

    Words with a count below the level ``least`` aren't listed. ``start`` is the class before a text.
    """

    words: np.ndarray
    n: np.ndarray
    own: np.ndarray
    least: int
    start: int


@dataclass
class ClassModel:
    """Log10 probabilities: of classes after classes, and of words within their class.

    ``own`` and ``emission`` are those of the listed words, with words never seen at the end.
    ``sizes`` has the log10 count of each class.
    """

    listed: Listed
    own: np.ndarray
    emission: np.ndarray
    transition: np.ndarray
    sizes: np.ndarray
    total: int
    distinct: int


def with_classes(documents: DataFrame, listed: Listed, classes: DataFrame) -> DataFrame:
    """Each text as the classes of its tokens.

    Returns ``rest`` (the columns but ``text``), ``n_tokens``, ``n_known`` (tokens seen in training),
    ``more`` and ``logs`` (sums of log10 of their counts, with and without one added), ``own`` (a
    16-bit class for each token) and ``found`` (places and classes that replace those in ``own``).
    """
    sent = documents.sparkSession.sparkContext.broadcast(listed)
    unseen = int(listed.own[-1])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed, part, row = sent.value, TaskContext.get().partitionId(), 0
        words, n = Vocabulary(listed.words), np.append(listed.n, 0)
        logs = np.stack([n > 0, np.log10(n + 1.0), np.log10(np.maximum(n, 1))], axis=1)
        for batch in slices(batches, "text"):
            found, bounds = tokens(batch)
            place = words.places(found)
            own = pa.py_buffer(listed.own[place].astype(np.uint16))
            own = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer((bounds * 2).astype(np.int32)), own])
            rare = np.flatnonzero(place == len(listed.words))
            at = rare - np.repeat(bounds[:-1], np.diff(np.searchsorted(rare, bounds)))
            lists = pa.StructArray.from_arrays([pa.array(at), pa.array(found[rare].view(np.int64))], ["at", "word"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, bounds), pa.int32()), lists)
            ids = (part << 40) + row + np.arange(batch.num_rows)
            row += batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), batch.column("rest"), pa.array(np.diff(bounds)), *map(pa.array, sums(logs[place], bounds).T), own, lists],
                ["row", "rest", "n_tokens", "known", "more", "logs", "own", "rare"],
            )

    rest = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in documents.columns if c != "text"])
    packed = documents.select(rest.alias("rest"), "text")
    kind = packed.schema["rest"].dataType.simpleString()
    rows = written(packed.mapInArrow(
        classify, f"row long, rest {kind}, n_tokens long, known double, more double, logs double, own binary, rare array<struct<at: long, word: long>>",
    ), "classified")
    rare = (
        rows.select("row", F.inline("rare")).join(classes.where((level() < listed.least) & (F.col("class") < unseen)), "word")
        .groupBy("row").agg(
            F.count("*").alias("known_"), F.sum(F.log10(F.col("n") + 1)).alias("more_"), F.sum(F.log10("n")).alias("logs_"),
            F.collect_list(F.struct("at", "class")).alias("found"),
        )
    )
    added = [(F.col(c) + F.coalesce(f"{c}_", F.lit(0))).alias(c) for c in ("known", "more", "logs")]
    return rows.join(rare, "row", "left").select("rest", "n_tokens", *added, "own", "found")


def class_pairs(batch: pa.RecordBatch, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The class before each token, its own, and the texts' bounds, from rows of ``with_classes``."""
    column, found = batch.column("own").cast(pa.large_binary()), batch.column("found")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    own = np.frombuffer(column.buffers()[2], np.uint16, (bounds[-1] - bounds[0]) // 2, bounds[0]).astype(np.int64)
    bounds = (bounds - bounds[0]) // 2
    at, classes = pc.list_flatten(found).flatten()
    own[bounds[pc.list_parent_indices(found).to_numpy()] + at.to_numpy()] = classes.to_numpy()
    before = np.roll(own, 1)
    before[bounds[:-1]] = start
    return before, own, bounds


def transition_counts(texts: DataFrame, listed: Listed, classes: DataFrame) -> np.ndarray:
    """How often each class (column) follows each (row)."""
    size, start = int(listed.own[-1]) + 1, listed.start

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, np.int64)
        for batch in slices(batches, "own"):
            before, own, _ = class_pairs(batch, start)
            counts += np.bincount(before * size + own, minlength=size * size)
        pair = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(counts[pair])], ["pair", "n"])

    rows = with_classes(texts.select("text"), listed, classes).select("own", "found")
    table = rows.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[table.column("pair").to_numpy()] = table.column("n").to_numpy()
    return counts.reshape(size, size)


def train_classes(
    texts: DataFrame, classes: int = 24, clustered: int = 1000, classed: int = 20_000, frequent: int = 1_000_000,
) -> tuple[ClassModel, DataFrame]:
    """Learn from the ``text`` column; returns the model and the counts and classes of all tokens.

    ``clustered`` words go through exchange clustering; all others join one of its classes. The
    other numbers only bound memory: tasks count the contexts of ``classed`` words in arrays, and
    hold the counts and classes of at most ``frequent`` words. Those of the rest stay in tables.
    """
    counts = written(token_counts(texts), "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words, _, least = most_frequent(counts, frequent)
    known = np.append(words[words != END][: clustered - 1], END)
    pairs = pair_table(texts, known)
    groups = exchange_classes(pairs, classes)
    member = np.eye(classes)[groups]
    first = member.T @ pairs @ member
    fit = np.log((first + 0.1) / (first.sum(axis=0) + 0.1 * classes))
    table = written(word_classes(pair_counts(texts, known, groups, words[:classed], others=True), known, groups, fit), "classes")

    rows = table.where(level() >= least).toArrow()
    words, n, own = (rows.column(c).to_numpy() for c in ("word", "n", "class"))
    listed = Listed(words.view(np.uint64), n, np.append(own, classes), least, int(groups[-1]))
    by_class = transition_counts(texts, listed, table)[:, :-1]
    overall = (by_class.sum(axis=0) + 0.5) / (by_class.sum() + 0.5 * classes)
    after = (by_class + SHRINKAGE * overall) / (by_class.sum(axis=1, keepdims=True) + SHRINKAGE)
    unseen = 1 / (total + distinct + 1)
    transition = np.log10(np.column_stack([after * max(1 - unseen, 1e-9), np.full(classes + 1, unseen)]))
    sizes = np.log10(np.append(np.maximum(by_class.sum(axis=0), 1), 1))
    emission = np.append(np.log10(n), 0) - sizes[listed.own]
    return ClassModel(listed, listed.own, emission, transition, sizes, total, distinct), table


def score_texts(documents: DataFrame, model: ClassModel, counts: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts, for every row.

    Returns all columns but ``text``, and ``n_tokens`` (words and one end), ``n_known`` (those
    seen in training), ``base_score`` (each token on its own, with one added to its count) and
    ``score`` (the class model), which replace columns of these names. A null or empty text is
    its end alone. Counts and classes of rare words are joined, so they need not fit into memory.
    A word never seen in training is as likely in both scores.
    """
    made = ["n_tokens", "n_known", "base_score", "score"]
    values, start = model.transition - model.sizes, model.listed.start

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "own"):
            before, own, bounds = class_pairs(batch, start)
            kept = [name for name in batch.schema.names if name not in ("own", "found")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array(sums(values[before, own], bounds))], [*kept, "class"])

    rows = with_classes(documents.drop(*made), model.listed, counts)
    kind = rows.schema["rest"].dataType.simpleString()
    return rows.mapInArrow(score, f"rest {kind}, n_tokens long, known double, more double, logs double, class double").select(
        *[F.col(f"rest.`{c}`") for c in documents.columns if c not in (*made, "text")],
        "n_tokens", F.col("known").cast("long").alias("n_known"),
        (F.col("more") - F.col("n_tokens") * float(np.log10(model.total + model.distinct + 1))).alias("base_score"),
        (F.col("class") + F.col("logs")).alias("score"),
    )
