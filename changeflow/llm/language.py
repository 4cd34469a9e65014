"""Language identification of whole texts, mixed ones included.

A word's score for a language is the sum of the log-probabilities of its letter
triples, learned from texts of known language. The script of its letters first
narrows the languages that it can belong to. A Viterbi search over the words,
with a penalty for each switch of language, then labels spans.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.features import sample_rows
from changeflow.llm.tables import slices
from changeflow.llm.words import text_bytes, word_spans

TRIPLES = 1 << 16
SAMPLE_ROWS = 20_000
SWITCH_PENALTY = 12.0
OTHER_SCRIPT = -30.0
LEAST_SCRIPT_SHARE = 0.001  # of a language's letters, for a script to be its own

# First bytes of UTF-8 letters by script: name, first and last byte.
SCRIPTS = (
    ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC3, 0xC9), ("greek", 0xCD, 0xCF), ("cyrillic", 0xD0, 0xD3),
    ("hebrew", 0xD6, 0xD7), ("arabic", 0xD8, 0xDB), ("south asian", 0xE0, 0xE0), ("east asian", 0xE3, 0xED),
)
_NAMES = sorted({name for name, _, _ in SCRIPTS})
_SCRIPT = np.zeros(256, np.int64)  # 0: no letter of a known script
for _name, _low, _high in SCRIPTS:
    _SCRIPT[_low : _high + 1] = _NAMES.index(_name) + 1
_FOLD = np.arange(256, dtype=np.int64)
_FOLD[65:91] += 32
_FOLD[:33] = 32


@dataclass(frozen=True)
class Model:
    """What was learned: scores of letter triples, and of scripts, for each language."""

    languages: tuple[str, ...]
    triples: np.ndarray
    scripts: np.ndarray


def _triples(raw: np.ndarray) -> np.ndarray:
    """The bucket of the letter triple around every byte."""
    folded = np.concatenate(([32], _FOLD[raw], [32]))
    return ((folded[:-2] * 961 + folded[1:-1]) * 961 + folded[2:]) * 40503 % 65521


def trained(documents: DataFrame, sample: int = SAMPLE_ROWS) -> Model:
    """Learn from about ``sample`` rows of ``documents`` with a ``lang``, whole texts each.

    Triple and script counts are added up in Spark; what reaches the driver is
    bounded by the number of languages. Without rows the model knows no language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            raw, rows = text_bytes(part["text"])
            keys = np.concatenate((_triples(raw), TRIPLES + _SCRIPT[raw]))
            names = part["lang"].dictionary_encode()
            owner = np.repeat(names.indices.to_numpy(), np.diff(rows)).astype(np.int64)
            pairs, counts = np.unique(np.concatenate((owner, owner)) * 2 * TRIPLES + keys, return_counts=True)
            yield pa.RecordBatch.from_arrays([
                names.dictionary.take(pa.array(pairs // (2 * TRIPLES))), pa.array(pairs % (2 * TRIPLES)), pa.array(counts),
            ], ["lang", "key", "n"])

    some = sample_rows(documents.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text"), sample)
    found = some.select("lang", "text").mapInArrow(count, "lang string, key long, n long")
    found = found.groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(found["lang"].unique()))
    counts = np.zeros((2 * TRIPLES, len(languages)))
    counts[found["key"], [languages.index(x) for x in found["lang"]]] = found["n"]
    triples, scripts = counts[:TRIPLES], counts[TRIPLES : TRIPLES + len(_NAMES) + 1]
    scores = np.log((triples + 0.5) / (triples.sum(0) + 0.5 * TRIPLES))
    own = scripts >= LEAST_SCRIPT_SHARE * np.maximum(scripts[1:].sum(0), 1)
    own[0] = True
    narrowed = np.where(own | ~own.any(1, keepdims=True), 0.0, OTHER_SCRIPT)
    return Model(languages, (scores - scores.mean(1, keepdims=True) if languages else scores).astype(np.float32), narrowed.astype(np.float32))


def word_scores(texts: pa.Array, model: Model, words: int = 100_000) -> tuple[np.ndarray, np.ndarray]:
    """Score of every word for every language, and where each text's words begin. So many ``words`` are scored at a time."""
    raw, rows = text_bytes(texts)
    starts, ends, bounds = word_spans(raw, rows)
    scores = np.zeros((len(starts), len(model.languages)), np.float32)
    for at in range(0, len(starts), words):
        own, first = slice(at, at + words), starts[at]
        part = raw[first : ends[own][-1]]
        sums = np.zeros((len(part) + 1, len(model.languages)))
        np.cumsum(model.triples[_triples(part)] + model.scripts[_SCRIPT[part]], axis=0, out=sums[1:])
        scores[own] = sums[ends[own] - first] - sums[starts[own] - first]
    return scores, bounds


def _most_gained(one: np.ndarray, other: np.ndarray) -> float:
    """The most that the sum over any span of words is larger in ``one`` than in ``other``."""
    gain = np.concatenate(([0.0], np.cumsum(one - other, dtype=np.float64)))
    return (gain - np.minimum.accumulate(gain)).max()


def best_path(scores: np.ndarray, penalty: float = SWITCH_PENALTY) -> np.ndarray:
    """The language of each word that makes the sum of scores, less ``penalty`` per switch, largest."""
    main = int(scores.sum(0, dtype=np.float64).argmax())
    if max(_most_gained(other, scores[:, main]) for other in scores.T) <= penalty / 2:
        return np.full(len(scores), main)  # a path of n spans has n - 1 switches at least, which cost more than n such gains
    back, best = np.zeros(scores.shape, np.int16), scores[0].astype(np.float64)
    stay = np.arange(scores.shape[1])
    for i in range(1, len(scores)):
        top = int(best.argmax())
        switch = best < best[top] - penalty
        back[i] = np.where(switch, top, stay)
        best = np.where(switch, best[top] - penalty, best) + scores[i]
    path = np.empty(len(scores), np.int64)
    path[-1] = best.argmax()
    for i in range(len(scores) - 1, 0, -1):
        path[i - 1] = back[i, path[i]]
    return path


def with_languages(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with ``lang_pred``, ``lang_score`` and ``lang_spans``.

    ``lang_spans`` lists (start, end, lang) in words, end exclusive;
    ``lang_pred`` is the language of most words (the first by name, if equal) and
    ``lang_score`` its share of them. A text that is null or has no letter, or
    any text when no language is known, is ``und`` with score 0 and no spans.
    """
    columns, names = documents.columns, [*model.languages, "und"]
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            scores, bounds = word_scores(part["text"], model)
            found: list[tuple] = []
            for text, (a, b) in zip(part["text"], itertools.pairwise(bounds), strict=True):
                if b == a or not model.languages or not any(map(str.isalpha, text.as_py())):
                    found.append((len(names) - 1, 0.0, []))
                    continue
                path = best_path(scores[a:b])
                cuts = [0, *(np.flatnonzero(np.diff(path)) + 1).tolist(), len(path)]
                counts = np.bincount(path, minlength=len(names))
                found.append((int(counts.argmax()), counts.max() / len(path), [
                    {"start": s, "end": e, "lang": names[path[s]]} for s, e in itertools.pairwise(cuts)]))
            which, share, spans = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([
                *part.columns, pa.array([names[i] for i in which]), pa.array(share, pa.float64()), pa.array(spans, pa.list_(span)),
            ], [*columns, "lang_pred", "lang_score", "lang_spans"])

    types = ", ".join(f"`{c}` {t}" for c, t in documents.dtypes)
    return documents.mapInArrow(
        run, f"{types}, lang_pred string, lang_score double, lang_spans array<struct<start: long, end: long, lang: string>>")
