"""Ranked search against a plain loop over all documents."""

import math
import random
import re
from collections import Counter

import pytest

from changeflow.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def ranked_by_hand(queries, documents, top):
    own = [(i, terms_of(t)) for i, t in documents]
    own = [(i, c) for i, c in own if c]
    length, found = sum(c.total() for _, c in own), []
    holding = Counter(t for _, c in own for t in c)
    for item, text in sorted(set(queries), key=str):
        scores = []
        for doc, c in own:
            m = 75 + 25 * c.total() * len(own) // length
            score = sum(
                n * math.floor(1000 * math.log((2 * len(own) + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, n in terms_of(text).items())
            if score > 0:
                scores.append((-score, doc is not None, doc, score))
        found += [(item, rank, doc, score) for rank, (*_, doc, score) in enumerate(sorted(scores)[:top], 1)]
    return found


@pytest.mark.parametrize("block", [3, 100])
def test_ranking_equals_a_full_scan(documents, spark, block):
    rng = random.Random(4)
    words = ["the", "The", "of", "naïve", "É", "x1", "end.", "a-b", "rare", "日本", "z"] + [f"w{i}" for i in range(40)]
    texts = [" ".join(rng.choices(words, range(len(words), 0, -1), k=rng.randint(0, 60))) for _ in range(120)]
    texts += [None, "", " .,; ", texts[3], texts[3], "the " * 30_000]
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 25)))) for i in range(12)]
    queries += [queries[0], (50, None), (51, "--"), (52, "absent")]
    found = search.ranked(
        spark.createDataFrame(queries, "item_id long, text string"), documents(texts), top=7, block=block).collect()
    assert sorted(map(tuple, found)) == sorted(ranked_by_hand(queries, list(enumerate(texts)), 7))


def test_empty_tables_match_nothing(documents, spark):
    queries = spark.createDataFrame([(1, "the end")], "item_id long, text string")
    assert search.ranked(queries, documents([])).count() == 0
    assert search.ranked(queries.limit(0), documents(["the end"])).count() == 0


def test_documents_without_an_id_come_first_among_equals(spark):
    rows = spark.createDataFrame([(2, "a b", 1), (None, "a b", 1), (1, "c", 1)], "doc_id long, text string, score int")
    queries = spark.createDataFrame([(1, "a", "x")], "item_id long, text string, doc_id string")
    assert [(r.rank, r.doc_id) for r in search.ranked(queries, rows).orderBy("rank").collect()] == [(1, None), (2, 2)]


def test_shared_sums_add_up_and_share_work():
    rng = random.Random(5)
    queries = [{t: rng.choice((1, 1, 2)) for t in rng.sample(range(30), rng.randint(0, 25))} for _ in range(40)]
    plan = search.shared_sums(queries)
    terms = [Counter({leaf: 1}) for leaf in plan.leaves]
    for a, b in plan.joins:
        terms.append(terms[a] + terms[b])
    for query, parts in zip(queries, plan.parts, strict=True):
        assert sum((terms[p] for p in parts), Counter()) == Counter(query.items())
    work = len(plan.joins) + sum(max(0, len(p) - 1) for p in plan.parts)
    assert work < 0.7 * sum(max(0, len(q) - 1) for q in queries)
