"""Merging of result parts: nothing is lost or doubled, whoever reads and wherever a run stops."""

import os

import pytest

from changeflow.streaming import runner


def rows_of(spark, path):
    return sorted((r.micro_batch, r.v) for r in runner.read_parts(spark, path).collect())


def part(spark, i):
    return spark.createDataFrame([(i,), (-i,)], "v long").coalesce(1)


def test_the_number_of_folders_stays_small(spark, scratch):
    out = os.path.join(scratch, "out")
    write = runner.Parts(out, merge_every=3)
    for i in range(30):
        write(part(spark, i), i)
        assert len([n for n in os.listdir(out) if "=" in n]) <= 12
    assert rows_of(spark, out) == sorted((i, v) for i in range(30) for v in (i, -i))
    newest = runner.read_newest_per_key(spark, out, ["v"])
    assert newest.count() == 59


def test_readers_that_began_before_a_merge_can_finish(spark, scratch):
    out = os.path.join(scratch, "out")
    write = runner.Parts(out, merge_every=3)
    for i in range(3):
        write(part(spark, i), i)
    reader = runner.read_parts(spark, out)
    write(part(spark, 3), 3)  # merges the first three
    assert reader.count() == 6 and runner.read_parts(spark, out).count() == 8


def test_a_stop_while_merging_loses_nothing(spark, scratch, monkeypatch):
    out = os.path.join(scratch, "out")
    write = runner.Parts(out, merge_every=3)
    for i in range(3):
        write(part(spark, i), i)
    with monkeypatch.context() as m:
        m.setattr(runner, "write_part", lambda *_: pytest.fail("stopped"))
        with pytest.raises(pytest.fail.Exception):
            write(part(spark, 3), 3)  # stops after the merge, before the new part
    merged = next(n for n in os.listdir(out) if n.startswith("merged="))
    expected = sorted((i, v) for i in range(3) for v in (i, -i))
    assert rows_of(spark, out) == expected
    os.remove(os.path.join(out, merged, "_SUCCESS"))  # as if it had stopped while copying
    assert rows_of(spark, out) == expected
    again = runner.Parts(out, merge_every=3)  # a new run writes the unfinished batch anew and removes no older folder
    for i in range(3, 9):
        again(part(spark, i), i)
    assert rows_of(spark, out) == sorted((i, v) for i in range(9) for v in (i, -i))


def test_restarts_do_not_add_up_for_readers(spark, scratch):
    out = os.path.join(scratch, "out")
    for i in range(24):
        if i % 2 == 0:
            write = runner.Parts(out, merge_every=3)  # every run writes two parts only
        write(part(spark, i), i)
        assert len(runner.live_parts(spark, out)) <= 8
    assert rows_of(spark, out) == sorted((i, v) for i in range(24) for v in (i, -i))


def test_whole_results_keep_their_newest_parts(spark, scratch):
    out = os.path.join(scratch, "out")
    write = runner.Parts(out, merge_every=2, newest_only=True)
    for i in range(9):
        write(part(spark, i), i)
        assert {r.v for r in runner.read_newest_part(spark, out).collect()} == {i, -i}
    assert len(runner.list_batches(spark, out)) <= 4
