"""Language model scores: counts against plain Python, probabilities that add up, and gain on unseen texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from changeflow.llm import language_model as lm


def tokens_of(text):
    return [w.encode().lower() for w in (text or "").replace("\x1c", "x").split(None)] + [b""]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    north = ["sol", "fjeld", "vind", "Havet", "snefald", "og", "en"]
    south = ["casa", "fiume", "vento", "Mare", "e", "una", "strada"]
    return [" ".join(rng.choices(rng.choice((north, south)), k=rng.randint(5, 40))) + "\n" for _ in range(400)]


@pytest.mark.parametrize("frequent", [4, 1000])
def test_base_scores_are_those_of_all_counts(documents, texts, frequent):
    odd = [None, "", " \t\n", "Sol sol SOL", "unseen words\x0bhere", "É é"]
    table = documents(texts[:60] + odd)
    known = Counter(t for text in texts[:60] + odd[:3] for t in tokens_of(text))
    model = lm.trained(table.filter("doc_id < 63"), frequent_words=frequent, rounds=2)
    assert (model.tokens, model.words) == (known.total(), len(known))
    assert sum(1 for w in model.vocabulary if w) <= frequent
    found = {r.doc_id: r for r in lm.scores(table, model).collect()}
    assert len(found) == 66
    for i, text in enumerate(texts[:60] + odd):
        own = tokens_of(text)
        base = sum(math.log10((known[t] + 1) / (known.total() + len(known) + 1)) for t in own)
        assert (found[i].n_tokens, found[i].n_known) == (len(own), sum(known[t] > 0 for t in own))
        assert found[i].base_score == pytest.approx(base)
        assert found[i].score < 0


def test_probabilities_add_up_to_one(documents, texts):
    """After any words, all known next tokens and an unseen one of every class take the whole probability."""
    model = lm.trained(documents(texts[:50]), frequent_words=5, rounds=3)
    rare = {bytes(r.word): r.n for r in model.rare.collect()}
    inside = np.zeros(len(model.class_sizes))
    for word in [*model.vocabulary, *rare]:
        number = model.vocabulary[word]
        inside[model.classes[number]] += (rare.get(word) or model.counts[number]) + 1
    unseen = model.classes[len(model.vocabulary):]
    inside[unseen] += 1
    assert inside.tolist() == model.class_sizes.tolist()
    every = lm._features(np.arange(len(inside) ** 2), len(inside), len(model.weights))
    assert np.exp(lm._class_log_probabilities(model.weights, every)).sum(1) == pytest.approx(1, abs=1e-4)


def test_words_before_help_to_predict(documents, texts):
    model = lm.trained(documents(texts[:300]))
    held_out = lm.scores(documents(texts[300:]), model).toPandas()
    assert held_out["score"].sum() > held_out["base_score"].sum() + 0.2 * held_out["n_tokens"].sum()


def test_histories_begin_anew_with_each_text():
    classes = np.array([1, 2, 3, 0, 0, 4, 0])  # three texts, closed by class 0
    found = lm._histories(classes, np.array([0, 4, 5, 7]), 0, 10)
    assert found.tolist() == [0, 1, 12, 23, 0, 0, 4]


def test_nothing_to_learn_from(documents):
    model = lm.trained(documents([]))
    found = lm.scores(documents(["a b", None]), model).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.base_score) for r in found] == [(3, 0, 0.0), (1, 0, 0.0)]
    assert lm.scores(documents([]), model).count() == 0
