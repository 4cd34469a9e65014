"""Near-duplicates by SimHash and repeated passages, against brute force over small texts."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from changeflow.llm import simhash, substrings
from changeflow.llm.components import components

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def texts(seed, n=60):
    """Made-up texts that share passages, with odd ones among them."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    shared = [" ".join(rng.choices(vocabulary, k=20)) for _ in range(3)]
    out = [None, "", "  \n\t ", "one", "one two three", "A b c d\x0be", "same " * 40, "same " * 25]
    for _ in range(n):
        text = " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))
        out.append(f"{text}\n{rng.choice(shared)} {text[:30]}" if rng.random() < 0.5 else text)
    return out + out[-5:] + [t.replace("w1", "W1") for t in out[-5:]]


def plain_simhash(text, size):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, most):
    lead = dict.fromkeys(values)
    for start in sorted(values, key=lambda v: values[v] is None):
        if lead[start] is None:
            found, todo = {start}, [start]
            while todo:
                one = todo.pop()
                near = {v for v in values if v not in found and bin(values[one] ^ values[v]).count("1") <= most}
                found |= near
                todo += near
            for v in found:
                lead[v] = min(found)
    return lead


def test_simhash_matches_its_definition():
    for text in texts(1):
        for size in (1, 4):
            assert simhash.simhash(text, size) == plain_simhash(text, size)


def test_near_duplicate_groups(documents):
    rows = texts(2)
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(documents(rows), 4, 4).collect()}
    values = {i: plain_simhash(t, 4) for i, t in enumerate(rows)}
    assert {i: r.bits % 2**64 for i, r in found.items()} == values
    assert {i: r.component_id for i, r in found.items()} == plain_groups(values, 4)


@pytest.mark.parametrize("limit", [20_000, 8])
def test_links_connect_all_near_fingerprints(spark, limit):
    """Clusters of fingerprints a few bits apart; with the small limit their cells are split."""
    rng = np.random.default_rng(limit)
    centres = rng.integers(0, 2**64, 12, dtype=np.uint64)
    points = {int(c) for c in centres}
    for c in centres[:4]:
        for _ in range(30):
            points.add(int(c) ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(1, 4), replace=False)))
    signed = [(p - 2**64 if p >> 63 else p,) for p in sorted(points)]
    links = simhash.near_links(spark.createDataFrame(signed, "bits long"), 4, limit).collect()
    assert all(bin((r.a ^ r.b) % 2**64).count("1") <= 4 for r in links)
    lead = {p: p for p, in signed}
    for r in sorted(links):
        old, new = sorted((lead[r.a], lead[r.b]), reverse=True)
        lead = {p: new if v == old else v for p, v in lead.items()}
    expected = plain_groups({p: p % 2**64 for p, in signed}, 4)
    assert len(set(lead.values())) == len(set(expected.values()))


def test_every_near_pair_shares_a_cell():
    """A fingerprint and any other up to four bits away agree on the counts of some grid."""
    rng = np.random.default_rng(3)
    masks = simhash.grid_masks(4)
    assert len(masks) == 70
    pairs = lambda x: (x & x >> 1 & 0x5555555555555555) << 1 | (x ^ x >> 1) & 0x5555555555555555
    for _ in range(300):
        one = int(rng.integers(0, 2**64, dtype=np.uint64))
        other = one ^ sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(pairs(one) & m == pairs(other) & m for m in masks)


def test_one_document_of_each_group_stays(documents):
    rows = documents([(4, "a b c d e f", "x", "s", 1), (2, "a b c d e f", "y", "s", 2), (None, "a b c d e f", "z", "s", 3), (9, "other words in here", None, None, None)])
    kept = simhash.without_near_duplicates(rows)
    assert kept.columns == rows.columns
    assert {r.doc_id for r in kept.collect()} == {2, 9, None}


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (3, 2)], "a long, b long")
    found = {r.node: r.component for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert components(links.limit(0)).count() == 0


@pytest.mark.parametrize("length", [13, 5])
def test_repeated_passages(documents, length):
    rows = texts(4)
    words = [WORDS.findall(t or "") for t in rows]
    first = {}
    for i, own in enumerate(words):
        for at in range(len(own) - length + 1):
            first.setdefault(tuple(own[at : at + length]), i)
    found = {r.doc_id: r for r in substrings.repeated_passages(documents(rows), length).collect()}
    assert len(found) == len(rows)
    for i, own in enumerate(words):
        gone = {at + k for at in range(len(own) - length + 1) if first[tuple(own[at : at + length])] < i for k in range(length)}
        assert found[i].n_words == len(own)
        assert {k for r in found[i].repeats for k in range(r.start, r.end)} == gone
        assert all(a.end < b.start for a, b in itertools.pairwise(found[i].repeats))
        assert found[i].kept_text == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_repeats_need_a_smaller_id(documents):
    passage = " ".join(f"p{i}" for i in range(15))
    rows = documents([(5, f"{passage} {passage}", None, None, None), (7, passage, None, None, None), (None, passage, None, None, None)])
    kept = {r.doc_id: r.kept_text for r in substrings.repeated_passages(rows).collect()}
    assert kept == {5: f"{passage} {passage}", 7: "", None: passage}


def test_empty_tables(documents):
    none = documents(["x"]).filter(F.lit(False))
    assert simhash.near_duplicate_groups(none).count() == 0
    assert simhash.without_near_duplicates(none).count() == 0
    assert substrings.repeated_passages(none).count() == 0
