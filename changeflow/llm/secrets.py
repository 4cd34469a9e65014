"""Secret scans through a trigram inverted index.

Each slice of texts gets an index from trigram to the texts that hold it, for the
trigrams that the rules ask for. A rule's Boolean trigram query, derived from its
pattern, is answered by intersecting and joining postings, and only the texts it
leaves are searched with the pattern. Rules without mandatory trigrams search
every text. Texts stay where they are read: nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.secret_rules import ANY, BASE_RULES, MORE_RULES, Query, Rule, trigram_query
from changeflow.llm.tables import slices
from changeflow.llm.words import text_bytes

SPANS = "array<struct<start: long, kind: string, end: long>>"
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _code(trigram: str) -> int:
    a, b, c = trigram.encode()
    return a << 16 | b << 8 | c


def _postings(texts: pa.Array, codes: np.ndarray) -> dict[int, np.ndarray]:
    """For each trigram code, the numbers of the texts that hold it."""
    raw, rows = text_bytes(texts)
    raw = _LOWER[raw].astype(np.uint32)
    found = (raw[:-2] << 16) | (raw[1:-1] << 8) | raw[2:]
    asked = np.zeros(1 << 24, bool)
    asked[codes] = True
    places = np.flatnonzero(asked[found])
    owners = np.searchsorted(rows, places, side="right") - 1
    pairs = np.unique(found[places].astype(np.int64) << 32 | owners)
    which, owners = pairs >> 32, pairs & 0xFFFFFFFF
    cuts = np.searchsorted(which, codes), np.searchsorted(which, codes, side="right")
    return {int(c): owners[a:b] for c, a, b in zip(codes, *cuts, strict=True)}


def _candidates(query: Query, postings: dict[int, np.ndarray], n: int) -> np.ndarray:
    if query == ANY:
        return np.arange(n)
    out = np.zeros(n, bool)
    for trigrams in query:
        lists = sorted((postings[_code(t)] for t in trigrams), key=len)
        left = lists[0]
        for more in lists[1:]:
            left = left[np.isin(left, more, assume_unique=True)]
        out[left] = True
    return np.flatnonzero(out)


Spans = list[tuple[int, int, int]]  # start, number of the rule, end


def _searcher(rules: Sequence[Rule]) -> Callable[[pa.Array], Iterator[tuple[str | None, Spans]]]:
    """A function that gives each text of an Arrow column with its secrets, in order."""
    queries = [trigram_query(r.pattern) for r in rules]
    codes = np.array(sorted({_code(t) for q in queries for alternative in q for t in alternative}), np.int64)

    def search(column: pa.Array) -> Iterator[tuple[str | None, Spans]]:
        texts, postings = column.to_pylist(), _postings(column, codes)
        spans: list[Spans] = [[] for _ in texts]
        for order, (rule, query) in enumerate(zip(rules, queries, strict=True)):
            pattern = rule.compiled()
            part = "secret" if "secret" in pattern.groupindex else 0
            for i in _candidates(query, postings, len(texts)).tolist():
                for m in pattern.finditer(texts[i] or ""):
                    start, end = m.span(part)
                    if end - start >= rule.least and (not rule.least_value or len(m[2]) >= rule.least_value):
                        spans[i].append((start, order, end))
        return zip(texts, map(sorted, spans), strict=True)

    return search


def with_secrets(documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, name: str = "secrets") -> DataFrame:
    """``documents`` with ``name``: where secrets are, as (start, kind, end) in code points, by start.

    Matches of one rule never overlap and are found from the left; those that
    fail the rule's lengths are dropped. Equal starts follow the order of
    ``rules``. A null or empty text has none. ``text`` is the searched column.
    """
    search = _searcher(rules)
    columns, kinds = documents.columns, pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [[{"start": a, "kind": rules[k].kind, "end": b} for a, k, b in spans] for _, spans in search(part["text"])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, pa.list_(kinds))], [*columns, name])

    types = ", ".join(f"`{c}` {t}" for c, t in documents.dtypes)
    return documents.mapInArrow(run, f"{types}, `{name}` {SPANS}")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _masked(text: str, spans: Spans, mask: str) -> str:
    out, at = [], 0
    for start, _, end in spans:
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join((*out, text[at:]))


def redacted(documents: DataFrame, rules: Sequence[Rule] = BASE_RULES + MORE_RULES, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; overlapping ones by one mask.

    Other columns and texts without secrets stay as they are.
    """
    search, columns = _searcher(rules), documents.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            clean = pa.array([_masked(text, spans, mask) if spans else text for text, spans in search(part["text"])], part["text"].type)
            yield part.set_column(columns.index("text"), "text", clean)

    return documents.mapInArrow(run, documents.schema)
