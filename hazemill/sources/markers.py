"""Marker files that track job progress on any Hadoop-compatible file system.

Creating a file is atomic, but writing a table is not, so a marker created after a write
confirms that the write completed.
"""

from bisect import bisect_left
from collections.abc import Callable

from pyspark.sql import SparkSession

LANDED = "landed"
FILED = "filed"
APPENDED = "appended"
COMMITTED = "committed"
FETCHED = "fetched"
TRIAGED = "triaged"

# Batch ID reserved for historical rows imported into a warehouse. Regular batch IDs start at 1.
HISTORY_BATCH = 0

# Completing any of these steps claims a batch ID. LANDED and FILED batches are guaranteed to be appended later.
_FIRST_STEPS = (LANDED, FILED, APPENDED, FETCHED, TRIAGED)
_PREDECESSOR_STEPS = {APPENDED: (LANDED, FILED)}


def resolve_hadoop_path(spark: SparkSession, uri: str):
    """Return the Hadoop `FileSystem` and `Path` for `uri`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, uri: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = resolve_hadoop_path(spark, uri)
    return fs.makeQualified(path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, including hidden ones, or an empty list if it does not exist."""
    fs, path = resolve_hadoop_path(spark, folder)
    if not fs.exists(path):
        return []
    # Join the paths into one string in the JVM to avoid several Py4J calls per file.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(path))
    joined_paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        paths
    ).mkString("\0")
    return sorted(uri.rpartition("/")[2] for uri in joined_paths.split("\0") if uri)


def create_marker(spark: SparkSession, uri: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, path = resolve_hadoop_path(spark, uri)
    fs.createNewFile(path)


def write_text_file(spark: SparkSession, uri: str, text: str) -> None:
    """Write a short string to a single file."""
    fs, path = resolve_hadoop_path(spark, uri)
    stream = fs.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _find_last_consecutive(exists: Callable[[int], bool], start: int = 0) -> int:
    """Find the last existing consecutive number after `start` using exponential search (O(log n) probes)."""
    bound = 1
    while exists(start + bound):
        bound *= 2
    return (
        start
        + bisect_left(
            range(bound),
            True,
            lo=bound // 2 + 1,
            key=lambda offset: not exists(start + offset),
        )
        - 1
    )


class Ledger:
    """Track the completed steps of each raw data batch, as well as event counts, using marker files.

    IDs are consecutive, so markers are looked up by name without listing the directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files, self._folder = resolve_hadoop_path(spark, folder)
        self._last_batch = HISTORY_BATCH

    def has(self, batch: int, step: str) -> bool:
        """Return whether `batch` has completed `step`."""
        return self._files.exists(self._folder.suffix(f"/{batch}.{step}"))

    def record(self, batch: int, step: str) -> None:
        """Mark `step` as completed for `batch`."""
        self._files.createNewFile(self._folder.suffix(f"/{batch}.{step}"))

    def next_batch(self) -> int:
        """Return the first batch ID with no completed step. Any data stored under it is from an incomplete write."""
        self._last_batch = _find_last_consecutive(
            lambda batch: self._has_any(batch, _FIRST_STEPS), self._last_batch
        )
        return self._last_batch + 1

    def waiting(self, step: str, next_step: str) -> list[int]:
        """Return the batches that have completed `step` but not `next_step`, oldest first.

        Records a high-water mark up to which no batch can still become pending, so later calls resume from there.
        """
        latest = self.next_batch() - 1
        marker = f"all-{step}-{next_step}"
        cursor = next(
            (
                batch
                for batch in range(latest, HISTORY_BATCH, -1)
                if self.has(batch, marker)
            ),
            HISTORY_BATCH,
        )
        prior_steps = (step, *_PREDECESSOR_STEPS.get(step, ()))
        batches = range(cursor + 1, latest + 1)
        pending = [
            batch
            for batch in batches
            if not self.has(batch, next_step) and self._has_any(batch, prior_steps)
        ]
        if (new_cursor := min(pending, default=latest + 1) - 1) > cursor:
            self.record(new_cursor, marker)
        return [
            batch
            for batch in (HISTORY_BATCH, *pending)
            if self.has(batch, step) and not self.has(batch, next_step)
        ]

    def count(self, event: str) -> int:
        """Return the number of times `event` has been recorded."""
        return _find_last_consecutive(lambda number: self.has(number, event))

    def tick(self, event: str) -> None:
        """Increment the counter for `event`."""
        self.record(self.count(event) + 1, event)

    def _has_any(self, batch: int, steps: tuple[str, ...]) -> bool:
        return any(self.has(batch, step) for step in steps)
