"""The live key-value writer, driven through a recording client.

The client below is made up for the test: each task appends the commands it
would send to a file, and the test replays them against a dictionary with
the store's rules, including the batch guards.
"""

import json
import os
import sys
import uuid

from pyspark import cloudpickle
from pyspark.sql import functions as F

from changeflow.sinks import kv as kv_sink

# Tasks run in worker processes that cannot import this test module, so its
# client classes travel with the functions that use them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RecordingPipeline:
    def __init__(self, path):
        self.path = path
        self.sent = []

    def __getattr__(self, name):
        def record(*args, **kwargs):
            self.sent.append([name, list(args), kwargs])
        return record

    def execute(self):
        with open(self.path, "a") as fh:
            for cmd in self.sent:
                fh.write(json.dumps(cmd) + "\n")
        self.sent = []


class RecordingClient:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"{uuid.uuid4().hex}.jsonl")

    def pipeline(self, transaction=False):
        return RecordingPipeline(self.path)

    def eval(self, *args):
        with open(self.path, "a") as fh:
            fh.write(json.dumps(["eval", list(args), {}]) + "\n")


def factory(folder):
    return lambda: RecordingClient(folder)


def replay(folder):
    store, guards = {}, {}
    for name in sorted(os.listdir(folder)):
        for line in open(os.path.join(folder, name)):
            cmd, args, kwargs = json.loads(line)
            if cmd == "sadd":
                store.setdefault(args[0], set()).update(args[1:])
            elif cmd == "set":
                if not (kwargs.get("nx") and args[0] in store):
                    store[args[0]] = args[1]
            elif cmd == "eval":
                script, _n, key, guard, batch = args[:5]
                rest = args[5:]
                if "PUSH" in script:
                    chunk, values = rest[0], rest[1:]
                    done = guards.get(guard)
                    if done is not None and tuple(done) >= (batch, chunk):
                        continue
                    guards[guard] = (batch, chunk)
                    for v in values:
                        if "LPUSH" in script:
                            store.setdefault(key, []).insert(0, v)
                        else:
                            store.setdefault(key, []).append(v)
                else:
                    if guards.get(guard, -1) >= batch:
                        continue
                    guards[guard] = batch
                    store[key] = store.get(key, 0) + rest[0]
    return store


def test_sets_counters_and_lists_survive_redelivery(spark, scratch):
    members = spark.createDataFrame([("uv:d1", "u1"), ("uv:d1", "u2"), ("uv:d1", "u1"), ("uv:d2", "u1")],
                                    "kv_key string, member string")
    counts = spark.createDataFrame([("clicks:u1", 2), ("clicks:u2", 1), ("clicks:u1", 1)], "kv_key string, n bigint")
    items = spark.createDataFrame([("l:u1", "a", 1), ("l:u1", "b", 2), ("l:u1", "c", 3), ("l:u2", "x", 1)],
                                  "kv_key string, value string, t int")
    for _ in range(2):  # the second round is the same batch delivered again
        kv_sink.add_set_members(members, factory(scratch))
        kv_sink.increment_counters(counts, factory(scratch), batch_id=4)
        kv_sink.push_lists(items, factory(scratch), batch_id=4, order=["t"], chunk_size=2)
        kv_sink.push_lists(items.withColumn("kv_key", F.concat(F.lit("tail:"), "kv_key")), factory(scratch),
                           batch_id=4, order=["t"], chunk_size=2, side="tail")
    store = replay(scratch)
    assert store["uv:d1"] == {"u1", "u2"} and store["uv:d2"] == {"u1"}
    assert store["clicks:u1"] == 3 and store["clicks:u2"] == 1
    assert store["l:u1"] == ["c", "b", "a"] and store["l:u2"] == ["x"]
    assert store["tail:l:u1"] == ["a", "b", "c"]


class AnsweringPipeline:
    """Made up for the test: answers lookups from a fixed dictionary."""

    def __init__(self, data):
        self.data, self.calls = data, []

    def get(self, k):
        self.calls.append(self.data.get(("string", k)))

    def hget(self, k, f):
        self.calls.append(self.data.get(("hash", k), {}).get(f.encode()))

    def hgetall(self, k):
        self.calls.append(self.data.get(("hash", k), {}))

    def ttl(self, k):
        self.calls.append(self.data.get(("ttl", k), -2))

    def execute(self):
        out, self.calls = self.calls, []
        return out


class AnsweringClient:
    def __init__(self, data):
        self.data = data

    def pipeline(self, transaction=False):
        return AnsweringPipeline(self.data)


def test_live_lookups_answer_per_batch(spark):
    from changeflow.sources import kv as kv_source

    data = {("string", "last_ip:u1"): b"1.1.1.1", ("hash", "ad:a"): {b"campaign": b"c", b"owner": b""},
            ("ttl", "last_ip:u1"): 30}
    keys = spark.createDataFrame([("last_ip:u1",), ("last_ip:u2",), (None,)], "kv_key string")
    make = lambda: AnsweringClient(data)  # the client is made up for the test
    got = {r.kv_key: r.v for r in kv_source.lookup(keys, "kv_key", "string", make, "v").collect()}
    assert got == {"last_ip:u1": "1.1.1.1", "last_ip:u2": None, None: None}
    ttl = {r.kv_key: r.t for r in kv_source.lookup(keys, "kv_key", "ttl", make, "t").collect()}
    assert ttl == {"last_ip:u1": 30, "last_ip:u2": -2, None: None}
    ads = spark.createDataFrame([("ad:a",), ("ad:b",)], "kv_key string")
    whole = {r.kv_key: r.f for r in kv_source.lookup(ads, "kv_key", "hash", make, "f").collect()}
    assert whole == {"ad:a": {"campaign": "c", "owner": ""}, "ad:b": {}}
    one = {r.kv_key: r.c for r in kv_source.lookup(ads, "kv_key", "hash_field", make, "c", "campaign").collect()}
    assert one == {"ad:a": "c", "ad:b": None}
