"""Repair of conversations against a search over all edits. The chat turns are made up for the test."""

import heapq
import itertools
import random
import re

import pytest

from changeflow.llm import conversations, edits

FORM = re.compile(r"(s?(ua)+)?")


def cheapest_by_hand(roles, found):
    """Search all edits in order of cost, then of the alphabet."""
    queue, best = [(0, "", 0, "")], None
    while queue:
        cost, audit, at, initials = heapq.heappop(queue)
        if best is not None and cost > best[0]:
            return best
        if at == len(roles) and FORM.fullmatch(initials):
            best = min(best or (cost, audit), (cost, audit))
        if len(audit) < 3 * len(roles) + 3:
            for role in "ua":
                heapq.heappush(queue, (cost + 5, audit + "I", at, initials + role))
            if at < len(roles):
                heapq.heappush(queue, (cost + 2, audit + "D", at + 1, initials))
                if found[at] in ("", "truncated"):
                    stay = cost + 5 * (found[at] == "truncated")
                    heapq.heappush(queue, (stay, audit + "K", at + 1, initials + (roles[at][:1] or "-")))
                    for role in "ua":
                        heapq.heappush(queue, (stay + 1, audit + "R", at + 1, initials + role))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_repairs_are_the_cheapest_and_first(seed):
    rng = random.Random(seed)
    for _ in range(40):
        n = rng.randint(0, 5)
        roles = rng.choices(["user", "assistant", "system", "", "tool"], [5, 5, 2, 1, 1], k=n)
        found = rng.choices(["", "blank", "duplicate", "truncated"], [6, 1, 1, 2], k=n)
        cost, audit = conversations.cheapest_edits(roles, found)
        assert (cost, audit) == cheapest_by_hand(roles, found)
        messages = conversations.edited([(r, "x") for r in roles], audit)
        assert FORM.fullmatch("".join(role[0] for role, _ in messages))


@pytest.mark.parametrize("prime", [(1 << 61) - 1, 7])
def test_strings_sort_as_their_texts(monkeypatch, prime):
    """With a small prime most hashes collide, and the order must still hold."""
    monkeypatch.setattr(edits, "_PRIME", prime)
    rng = random.Random(prime)
    strings, texts = edits.EditStrings(), [""]
    for _ in range(300):
        start, more = rng.randrange(max(0, len(texts) - 9), len(texts)), rng.choice("DK")
        assert strings.longer(start, more) == len(texts)
        texts.append(texts[start] + more)
    for a, b in itertools.product(range(0, 301, 7), repeat=2):
        assert strings.text(a) == texts[a]
        assert strings.before(a, b) == (texts[a] < texts[b])


def test_reports_of_whole_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),
        (2, 0, "user", "Why?"), (2, 3, "user", "Why?"), (2, 4, "assistant", "No end"), (2, None, "system", "Be kind."),
        (3, 0, "user", " \t"), (3, 0, None, None),
        (None, 5, "assistant", "Alone."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {r.conv_id: r for r in conversations.repaired(table.repartition(3)).collect()}
    assert len(found) == 4
    one, two, three, none = (found[i] for i in (1, 2, 3, None))
    assert (one.cost, one.audit, one.illegal, [tuple(m) for m in one.messages]) == (0, "KK", 0, [("user", "Hello."), ("assistant", "Hi!")])
    assert (two.gaps, two.duplicate, two.truncated, two.illegal) == (2, 1, 1, 1)
    assert (two.cost, two.audit) == cheapest_by_hand(["system", "user", "user", "assistant"], ["", "", "duplicate", "truncated"])
    assert (three.blank, three.audit, three.cost, three.messages) == (2, "DD", 4, [])
    assert (none.audit, none.cost, none.gaps) == ("D", 2, 0)


def test_long_conversations_and_empty_tables(spark):
    rows = spark.range(30_000).selectExpr(
        "7 AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "concat('Line ', id, '.') AS text")
    found = conversations.repaired(rows).collect()
    assert [(r.cost, r.audit, len(r.messages)) for r in found] == [(0, "K" * 30_000, 30_000)]
    assert conversations.repaired(rows.limit(0)).count() == 0
