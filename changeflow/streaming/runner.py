"""Running streaming jobs and keeping their results as restart-safe tables.

Every job writes through ``foreachBatch`` into a folder of per-batch parts
``<path>/micro_batch=<n>``. A part is overwritten when its batch runs again after
a restart, so a batch is never counted twice, and the checkpoint records a
batch as done only after its part is written:

* complete-mode jobs write the whole result each batch, and readers take the
  newest part;
* update-mode jobs write the keys each batch changed, and readers take the
  newest row per key.

A job that runs for long merges its older parts, see ``Parts``.
"""

from __future__ import annotations

import contextlib
import functools
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.session import work_dir

BATCH = "micro_batch"
MERGED = "merged"
MERGE_EVERY = 50


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single-file table becomes a one-file glob."""
    if path.endswith(".parquet") and "[" not in path:
        return path[:-1] + "[" + path[-1] + "]"
    return path


def list_batches(spark: SparkSession, path: str) -> list[int]:
    """The batch ids that have a committed part under ``path``, ascending."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(conf)
    if not fs.exists(hpath):
        return []
    ids = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        # A part counts once its write committed; an attempt cut short is rewritten when its batch reruns.
        if st.isDirectory() and name.startswith(BATCH + "=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            ids.append(int(name.split("=", 1)[1]))
    return sorted(ids)


def part_path(path: str, batch_id: int) -> str:
    """The folder of one batch's part."""
    return f"{path.rstrip('/')}/{BATCH}={batch_id}"


def write_part(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one batch's part, replacing what an earlier attempt of the same batch left.

    Only this batch's own folder is replaced; that is what makes a batch that
    runs again after a restart count once.
    """
    df.write.mode("overwrite").parquet(part_path(path, batch_id))


class Parts:
    """The parts that one run of a job writes, merged so that their number stays small.

    Once ``merge_every`` parts are there, they are copied into one folder
    ``merged=<first>-<last>-<run>``, which holds each row's batch in a column; as
    many of those are merged again, and so on. A merged folder counts from the
    moment its write committed, and from then on readers pass over the parts it
    holds. Those are removed one merge later, so a reader that has begun with
    them can finish. A stop at any point leaves either the parts or the whole
    merged folder. What earlier runs left is merged with the rest, so restarts
    do not add up for readers, but only folders written by this run are removed.
    With ``newest_only``, for jobs whose every part is the whole result, older
    parts are removed without being merged.
    """

    def __init__(self, path: str, merge_every: int = MERGE_EVERY, newest_only: bool = False) -> None:
        self.path, self.merge_every, self.newest_only = path.rstrip("/"), max(merge_every, 2), newest_only
        self.run = uuid.uuid4().hex[:8]
        self.levels: list[list[tuple[int, int, str]]] = [[]]  # first and last batch, and folder
        self.replaced: list[str] = []
        self.made: set[str] = set()
        self.begun = newest_only

    def _take_over(self, spark: SparkSession, batch_id: int) -> None:
        """Sort the parts that earlier runs left into the levels, larger and older ones higher."""
        level = 0
        for folder in reversed(live_parts(spark, self.path)):
            first, last = _batches_in(folder)
            while (last - first + 1) >= self.merge_every ** (level + 1):
                level += 1
                self.levels.append([])
            if last < batch_id:
                self.levels[level].insert(0, (first, last, folder))
        self.begun = True

    def __call__(self, rows: DataFrame, batch_id: int) -> None:
        """Write ``rows`` as the part of a batch. The batches before it are done for good, so their parts may be merged first."""
        if not self.begun:
            self._take_over(rows.sparkSession, batch_id)
        for level in range(len(self.levels)):
            if len(self.levels[level]) >= self.merge_every:
                self._merge(rows.sparkSession, level)
        write_part(rows, self.path, batch_id)
        self.made.add(part_path(self.path, batch_id))
        self.levels[0].append((batch_id, batch_id, part_path(self.path, batch_id)))

    def _merge(self, spark: SparkSession, level: int) -> None:
        parts = self.levels[level]
        first, last = parts[0][0], parts[-1][1]
        folder = f"{self.path}/{MERGED}={first}-{last}-{self.run}"
        if not self.newest_only:
            _read_folders(spark, self.path, [p[2] for p in parts]).write.parquet(folder)
        for old in self.replaced:
            _remove(spark, old)
        self.made |= {folder}
        self.made -= set(self.replaced)
        self.replaced, self.levels[level] = [p[2] for p in parts if p[2] in self.made], []
        if self.newest_only:
            return
        if level + 1 == len(self.levels):
            self.levels.append([])
        self.levels[level + 1].append((first, last, folder))


def part_sink(path: str, newest_only: bool = False) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch as its own part and merges older ones."""
    parts = Parts(path, newest_only=newest_only)
    return lambda batch, batch_id: parts(batch, batch_id)


def read_newest_part(spark: SparkSession, path: str) -> DataFrame:
    """The newest part: the whole result of a complete-mode job."""
    batches = list_batches(spark, path)
    if not batches:
        raise FileNotFoundError(f"no result parts under {path}")
    return spark.read.parquet(part_path(path, batches[-1]))


def _committed_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders under ``path`` whose write committed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    found = [status.getPath() for status in fs.listStatus(root) if status.isDirectory()]
    return [p.getName() for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]


def _remove(spark: SparkSession, folder: str) -> None:
    """Remove a folder that this run wrote."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextlib.contextmanager
def saved(rows: DataFrame, job: str) -> Iterator[DataFrame]:
    """``rows`` computed once for several uses, as files under the shared checkpoint folder that are removed after them.

    Unlike cached rows, which are read in the pieces that they were computed in,
    files are read in pieces of bounded size, and only the columns that a use needs.
    """
    folder = work_dir(rows.sparkSession, job)
    try:
        rows.write.parquet(folder)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder)
    finally:
        _remove(rows.sparkSession, folder)


def _batches_in(folder: str) -> tuple[int, int]:
    """The first and last batch that a part or merged folder holds."""
    numbers = folder.rsplit("=", 1)[1].split("-")
    return int(numbers[0]), int(numbers[1] if len(numbers) > 1 else numbers[0])


def live_parts(spark: SparkSession, path: str) -> list[str]:
    """The folders that together hold every batch once: merged ones, and parts and smaller merges that none of them holds."""
    names = _committed_folders(spark, path)
    ranges = {n: _batches_in(n) for n in names if n.startswith((MERGED + "=", BATCH + "="))}
    live: list[str] = []
    upto = None
    for name in sorted(ranges, key=lambda n: (ranges[n][0], -ranges[n][1], n.startswith(BATCH), n)):
        if upto is None or ranges[name][1] > upto:
            live.append(f"{path.rstrip('/')}/{name}")
            upto = ranges[name][1]
    return live


def _read_folders(spark: SparkSession, path: str, folders: Sequence[str], schema: str | None = None) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(f"{schema}, {BATCH} long")
    merged = [f for f in folders if f.rsplit("/", 1)[1].startswith(MERGED)]
    single = [f for f in folders if f not in merged]
    found = []
    if merged:
        found.append(reader.parquet(*merged))
    if single:
        found.append(reader.option("basePath", path).parquet(*single))
    found = [df.withColumn(BATCH, F.col(BATCH).cast("long")) for df in found]
    return functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), found)


def read_parts(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """All rows written under ``path``, with their batch as ``micro_batch``."""
    folders = live_parts(spark, path)
    if not folders:
        raise FileNotFoundError(f"no result parts under {path}")
    return _read_folders(spark, path, folders, schema)


def read_newest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key over all parts: the result of an update-mode job."""
    parts = read_parts(spark, path)
    cols = [c for c in parts.columns if c != BATCH]
    values = [c for c in cols if c not in keys]
    newest = parts.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_v"))
    return newest.select(*keys, *[F.col("_v")[c].alias(c) for c in values]).select(*cols)


def run(
    df: DataFrame,
    sink: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "update",
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start a checkpointed streaming job.

    Without ``processing_time`` it processes everything available and stops
    (``availableNow``); with it, it runs a batch on that interval until stopped.
    Restarting with the same checkpoint resumes after the last committed batch.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                   output_mode: str = "update") -> None:
    """Run a job over everything available, then stop."""
    query = run(df, sink, checkpoint, output_mode)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stop_when_idle(query: StreamingQuery, idle_seconds: float, poll_seconds: float = 1.0) -> None:
    """Stop a running job once no input row has arrived for ``idle_seconds``."""
    last_input = time.monotonic()
    while query.isActive:
        progress = query.lastProgress
        if progress and progress.get("numInputRows", 0) > 0:
            last_input = time.monotonic()
        if time.monotonic() - last_input >= idle_seconds:
            query.stop()
            break
        time.sleep(poll_seconds)
