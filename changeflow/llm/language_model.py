"""A language model of whole texts: hashed maximum entropy over classes of words.

Texts are words between white space, with A-Z in lower case, and one end each.
The probability of a token has two factors:

* of its class, given the two tokens before it: a softmax over hashed features,
  which are the class before, the pair of classes before and, skipping one
  token, the class before that;
* of the token within its class, by how often it was counted.

The most frequent words are classes of their own, the others are classed by
their last two bytes. All training texts are counted. What the weights learn
from is the table of how often each class followed each pair of classes, whose
size is bounded by the number of classes, whatever the input.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.tables import list_column, slices, stored
from changeflow.llm.words import mixed, pieces_of

END = b""  # the token that closes a text; no word is empty
FREQUENT_WORDS = 1 << 18  # at most so many words travel to every task with their counts
OWN_CLASSES = 60
ENDING_CLASSES = 66
BUCKETS = 1 << 12
HELD_WORDS = 300_000  # different words that a task counts before it passes them on
FEATURES = 4  # of every history
ROUNDS = 12


class Vocabulary(dict[bytes, int]):
    """Numbers of the frequent words; a word beyond them has the number of its class of endings."""

    def __init__(self, words: list[bytes], endings: dict[bytes, int], other: int) -> None:
        super().__init__(zip(words, itertools.count()))
        self.endings, self.other = endings, other

    def __missing__(self, word: bytes) -> int:
        return self.endings.get(word[-2:], self.other)

    def __reduce__(self) -> tuple:
        return Vocabulary, (list(self), self.endings, self.other)


@dataclass(frozen=True)
class Model:
    """Counts and weights. Arrays go by the numbers of ``vocabulary``: first the frequent words, then classes of endings."""

    vocabulary: Vocabulary
    classes: np.ndarray
    counts: np.ndarray
    class_sizes: np.ndarray  # counted tokens of each class, each word and the unseen one counted once more
    weights: np.ndarray  # a row per bucket, a column per class
    tokens: int
    words: int
    rare: DataFrame  # word, n: the counts of all words that are not frequent


def _words(text: bytes | None) -> Iterator[list[bytes]]:
    for piece in pieces_of((text or b"").lower()):
        yield piece.split()


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` (UTF-8) and ``n``: how often each word is in all texts; the end of a text is the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words, n = list(counts), list(counts.values())
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["word", "n"])

        for part in slices(batches, "text"):
            for text in part["text"].cast(pa.binary()).to_pylist():
                for words in _words(text):
                    counts.update(words)
                counts[END] += 1
            if len(counts) > HELD_WORDS:
                yield counted()
        yield counted()

    return documents.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _numbers(text: bytes | None, vocabulary: Vocabulary) -> tuple[np.ndarray, Counter[bytes]]:
    """Number of every token of a text, its end included, and how often it has each word that is not frequent."""
    numbers, rare = [], Counter()
    for words in _words(text):
        own = np.fromiter(map(vocabulary.__getitem__, words), np.int32, len(words))
        numbers.append(own)
        rare.update(words[i] for i in np.flatnonzero(own >= len(vocabulary)).tolist())
    return np.concatenate((*numbers, [vocabulary[END]])).astype(np.int32), rare


def _histories(classes: np.ndarray, ends: np.ndarray, end_class: int, n_classes: int) -> np.ndarray:
    """The pair of classes before every token, as one number; before a text stand two ends."""
    before = np.concatenate(([end_class, end_class], classes[:-1]))
    one, two = before[1:].copy(), before[: len(classes)].copy()
    after = ends[:-1]
    two[after] = end_class  # the first token of a text; the one before it is the last text's end already
    second = after[np.diff(ends) > 1] + 1
    two[second] = end_class
    return two.astype(np.int64) * n_classes + one


def _features(histories: np.ndarray, n_classes: int, buckets: int) -> np.ndarray:
    """Buckets of each history's features: one that all share, the class before, the one before that, and the pair."""
    two, one = np.divmod(histories.astype(np.uint64), np.uint64(n_classes))
    kinds = (one, two + np.uint64(1 << 20), histories.astype(np.uint64) + np.uint64(1 << 40))
    hashed = [mixed(k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)) % np.uint64(buckets - 1) + np.uint64(1) for k in kinds]
    return np.stack([np.zeros(len(histories), np.int64), *(h.astype(np.int64) for h in hashed)], axis=1)


def _class_log_probabilities(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    scores = weights[features].sum(1)
    scores -= scores.max(1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(1, keepdims=True))


def _followers(documents: DataFrame, vocabulary: Vocabulary, classes: np.ndarray, n_classes: int) -> DataFrame:
    """``history`` and ``followers``: how often each class came after each pair of classes, over all texts."""
    end_class = int(classes[vocabulary[END]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_classes**3, np.int64)
        for part in slices(batches, "text"):
            own = [_numbers(t, vocabulary)[0] for t in part["text"].cast(pa.binary()).to_pylist()]
            found = classes[np.concatenate(own)]
            ends = np.cumsum([0, *map(len, own)])
            counts += np.bincount(_histories(found, ends, end_class, n_classes) * n_classes + found, minlength=n_classes**3)
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])

    cells = documents.select("text").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    pair = F.struct((F.col("cell") % n_classes).cast("int").alias("class"), "n")
    return cells.groupBy(F.floor(F.col("cell") / n_classes).alias("history")).agg(F.collect_list(pair).alias("followers"))


def _learned(followers: DataFrame, start: np.ndarray, rounds: int, smooth: float = 2.0) -> np.ndarray:
    """Weights after some rounds of gradient steps, each worked out in parts over the histories.

    A part sends one row per bucket it touches. A step is the gradient (times seen
    less times expected) over the larger of both, shared among the features of a
    history, which never overshoots. ``smooth`` holds the weights of rare features back.
    """
    n_classes = len(start)
    weights = np.zeros((BUCKETS, n_classes), np.float32)
    weights[0] = start

    def part_gradient(now: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                histories = batch["history"].to_numpy()
                lengths = pa.compute.list_value_length(batch["followers"]).to_numpy(zero_copy_only=False)
                cells = batch["followers"].flatten()
                seen = np.zeros((len(histories), n_classes))
                seen[np.repeat(np.arange(len(histories)), lengths), cells.field("class").to_numpy()] = cells.field("n").to_numpy()
                features = _features(histories, n_classes, len(now))
                likely = np.exp(_class_log_probabilities(now, features))
                sums = np.concatenate((seen, seen.sum(1, keepdims=True) * likely), axis=1)
                buckets, at = np.unique(features, return_inverse=True)
                total = np.zeros((len(buckets), 2 * n_classes))
                np.add.at(total, at.reshape(features.shape), sums[:, None])
                bounds = np.arange(len(buckets) + 1) * 2 * n_classes
                yield pa.RecordBatch.from_arrays([pa.array(buckets), list_column(total.reshape(-1), bounds)], ["bucket", "sums"])
        return run

    for _ in range(rounds):
        found = followers.mapInArrow(part_gradient(weights), "bucket long, sums array<double>").toArrow().combine_chunks()
        sums = np.zeros((BUCKETS, 2 * n_classes))
        if found.num_rows:
            rows = pa.concat_arrays(found["sums"].chunks).flatten().to_numpy().reshape(-1, 2 * n_classes)
            np.add.at(sums, found["bucket"].to_numpy(), rows)
        times, expected = sums[:, :n_classes], sums[:, n_classes:]
        gradient = times - expected - smooth * weights
        weights += (gradient / (np.maximum(times, expected) + smooth) / FEATURES).astype(np.float32)
    return weights


def trained(documents: DataFrame, frequent_words: int = FREQUENT_WORDS, rounds: int = ROUNDS) -> Model:
    """Learn from the whole ``text`` of all ``documents``; a null text counts as empty.

    Counts of all words are kept as a table. The driver gets at most
    ``frequent_words`` of them, one row per ending of two bytes, and gradients of
    fixed size. Without documents the model knows no word.
    """
    counts = stored(word_counts(documents), "word-counts")
    step = F.floor(F.log2("n") * 8)  # frequencies in steps of an eighth of a doubling
    steps = counts.groupBy(step.alias("step")).agg(F.count("*").alias("words"), F.sum("n").alias("n"))
    steps = sorted(steps.collect(), reverse=True)
    enough = sum(1 for total in itertools.accumulate(s.words for s in steps) if total <= frequent_words)
    is_frequent = (step >= (steps[enough - 1].step if enough else 2**31)) | (F.col("word") == F.lit(END))
    found = {r.word: r.n for r in counts.filter(is_frequent).toLocalIterator()}
    found.setdefault(END, 0)
    frequent = [bytes(w) for w in sorted(found, key=lambda w: (-found[w], w))]
    own = dict.fromkeys([END, *frequent[:OWN_CLASSES]])
    sizes = {bytes(r.ending): r.size for r in counts.groupBy(F.substring("word", -2, 2).alias("ending")).agg(
        F.sum(F.col("n") + 1).alias("size")).collect()}  # at most 65,793 endings
    for word in own:
        sizes[word[-2:]] = sizes.get(word[-2:], 0) - found[word] - (found[word] > 0)
    endings = sorted(sizes, key=lambda e: (-sizes[e], e))[:ENDING_CLASSES]
    numbers = {e: len(own) + i for i, e in enumerate(endings)}
    other = len(own) + len(endings)
    class_sizes = np.array(
        [found[w] + 1 for w in own] + [sizes[e] + 1 for e in endings] + [sum(sizes.values()) - sum(sizes[e] for e in endings) + 1], float)

    beyond = len(frequent) - len(own)
    vocabulary = Vocabulary(frequent, {e: beyond + n for e, n in numbers.items()}, beyond + other)
    places = {w: i for i, w in enumerate(own)}
    classes = np.array([places.get(w, numbers.get(w[-2:], other)) for w in frequent] + list(range(len(own), other + 1)), np.int32)
    n_classes = len(class_sizes)
    followers = stored(_followers(documents, vocabulary, classes, n_classes).repartition(8, "history"), "followers")
    return Model(
        vocabulary, classes, np.array([found[w] for w in frequent] + [0] * (n_classes - len(own)), np.int64), class_sizes,
        _learned(followers, np.log(class_sizes / class_sizes.sum()), rounds),
        sum(s.n for s in steps), sum(s.words for s in steps), counts.filter(~is_frequent))


def scores(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of every row of ``documents``.

    ``score`` is the model's log10 probability of the whole text with its end,
    ``base_score`` that of counts alone: (n + 1) / (tokens + words + 1) for a word
    counted n times. ``n_known`` counts the tokens seen in training. A null text
    is empty, which leaves the end. Other columns are left out.

    Tasks score frequent words at once; the others are looked up in the table of
    counts by a join, in which no word is common any more.
    """
    vocabulary, classes, weights = model.vocabulary, model.classes, model.weights
    n_classes, end_class = len(model.class_sizes), int(model.classes[model.vocabulary[END]])
    known, logs = model.counts > 0, np.log10(model.counts + 1.0)
    class_logs = np.log10(model.class_sizes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.arange(n_classes**2)
        table = _class_log_probabilities(weights, _features(every, n_classes, len(weights))) / np.log(10) - class_logs
        row = TaskContext.get().partitionId() << 33
        for part in slices(batches, "text"):
            own, rare = zip(*(_numbers(t, vocabulary) for t in part["text"].cast(pa.binary()).to_pylist()), strict=True)
            numbers, ends = np.concatenate(own), np.cumsum([0, *map(len, own)])
            found = classes[numbers]
            context = table[_histories(found, ends, end_class, n_classes), found]
            firsts, bounds = ends[:-1], np.cumsum([0, *map(len, rare)])
            words = pa.array(itertools.chain.from_iterable(rare), pa.binary())
            times = pa.array(itertools.chain.from_iterable(r.values() for r in rare), pa.int64())
            pairs = pa.StructArray.from_arrays([words, times], ["word", "times"])
            yield pa.RecordBatch.from_arrays([
                pa.array(row + np.arange(part.num_rows)), part["doc_id"], pa.array(np.diff(ends)),
                pa.array(np.add.reduceat(known[numbers].astype(np.int64), firsts)), pa.array(np.add.reduceat(logs[numbers], firsts)),
                pa.array(np.add.reduceat(context, firsts)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pairs),
            ], ["row", "doc_id", "n_tokens", "n_known", "logs", "context", "rare"])
            row += part.num_rows

    rows = stored(documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "row long, doc_id long, n_tokens long, n_known long, logs double, context double, "
        "rare array<struct<word: binary, times: long>>"), "scored")
    rare = rows.select("row", F.inline("rare")).join(model.rare, "word").groupBy("row").agg(
        F.sum("times").alias("more_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"))
    logs_sum = F.col("logs") + F.coalesce("more_logs", F.lit(0.0))
    base = F.lit(float(np.log10(model.tokens + model.words + 1)))
    return rows.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (logs_sum - F.col("n_tokens") * base).alias("base_score"), (logs_sum + F.col("context")).alias("score"))
