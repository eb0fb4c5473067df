"""Hadoop file system utilities: scratch directories, small metadata files and atomic commits.

Existing data is never overwritten. Output is staged under a unique name and renamed into place, so
a failed job leaves either a fully committed directory or no committed output.
"""

from __future__ import annotations

import itertools
import json
import logging
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SUCCESS_MARKER = "_FINISHED"


class Location:
    """A file or directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: Any):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @cached_property
    def _hadoop(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._fs.makeQualified(self._hadoop).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop)

    def holds(self, other: Location) -> bool:
        """Return whether `other` is this path or one of its descendants."""
        self_uri, other_uri = (
            p._fs.makeQualified(p._hadoop).toString() for p in (self, other)
        )
        return f"{other_uri}/".startswith(f"{self_uri}/")

    def is_finished(self) -> bool:
        return (self / SUCCESS_MARKER).exists()

    def has_matches(self) -> bool:
        """Return whether this glob pattern matches any path."""
        return bool(self._fs.globStatus(self._hadoop))

    def matches(self) -> list[Location]:
        """Return the sorted paths that match this glob pattern."""
        statuses = self._fs.globStatus(self._hadoop) or []
        paths = sorted(status.getPath().toString() for status in statuses)
        return [Location(self.spark, path) for path in paths]

    def rename(self, target: Location) -> None:
        self._fs.mkdirs(target.parent._hadoop)
        if target.exists() or not self._fs.rename(self._hadoop, target._hadoop):
            raise OSError(f"could not rename {self} to {target}")

    def write_bytes(self, data: bytes) -> None:
        stream = self._fs.create(self._hadoop, False)
        try:
            if data:
                stream.write(data)
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=2, ensure_ascii=False).encode())

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop)
        try:
            return getattr(self.spark._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())


class ManagedFolder(Location):
    """A directory created by the current run, which is the only kind the run may delete."""

    def remove(self) -> None:
        self._fs.delete(self._hadoop, True)


class UniqueFolder(ManagedFolder):
    """A managed directory with a randomly generated name suffix."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}")


def get_checkpoint_root(spark: SparkSession) -> Location:
    """The application's folder under `spark.checkpoint.dir`, which every executor can reach."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if checkpoint_dir is None and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="rankloom-"))
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> UniqueFolder:
    """Return a unique scratch path under the checkpoint directory."""
    return UniqueFolder(get_checkpoint_root(spark), prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that the result survives executor loss."""
    get_checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the `with` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def require_disjoint_paths(sources: Iterable[str], targets: Iterable[Location]) -> None:
    """Raise ValueError if any source path is equal to or nested under a target path."""
    for source, target in itertools.product(sources, targets):
        if target.holds(Location(target.spark, source)):
            raise ValueError(
                f"the source {source} lies where {target} is to be written"
            )


def commit(staging_dir: Location, target: Location) -> None:
    """Rename a fully written staging directory to `target` and write the success marker.

    The marker is written last because object stores rename file by file. An existing target with
    no marker is moved to a sibling directory for inspection.
    """
    if target.is_finished():
        raise FileExistsError(f"{target} is already finished")
    if target.exists():
        backup_dir = (
            target.parent / f"_unfinished-{uuid.uuid4().hex[:16]}" / target.name
        )
        log.warning("%s was never finished; it is kept as %s", target, backup_dir)
        target.rename(backup_dir)
    staging_dir.rename(target)
    (target / SUCCESS_MARKER).write_bytes(b"")


@contextmanager
def staging(parent: Location) -> Iterator[Location]:
    """Yield a staging path under `parent` that is hidden from readers and cleaned up on exit."""
    staging_root = UniqueFolder(parent, "_staging")
    try:
        yield staging_root / "output"
    finally:
        staging_root.remove()


@contextmanager
def publishing(target: Location) -> Iterator[Location]:
    """Yield a staging path and commit it to `target` if the `with` block succeeds."""
    with staging(target.parent) as staging_dir:
        yield staging_dir
        commit(staging_dir, target)


def record_or_validate_settings(
    settings_dir: Location, settings: Mapping[str, Any]
) -> None:
    """Save a job's settings on the first run; on later runs, raise ValueError if they differ."""
    current = json.loads(json.dumps(settings, default=str))
    if not settings_dir.is_finished():
        with publishing(settings_dir) as staging_dir:
            (staging_dir / "settings.json").write_json(current)
        return
    saved = (settings_dir / "settings.json").read_json()
    if changed := [name for name in current if current[name] != saved.get(name)]:
        raise ValueError(
            f"{settings_dir.parent} was made with other settings: {changed}"
        )


def write_table(rows: DataFrame, output_dir: Location) -> DataFrame:
    """Write `rows` as Parquet to a new directory and return a DataFrame that reads from it."""
    rows.write.parquet(str(output_dir))
    return rows.sparkSession.read.schema(rows.schema).parquet(str(output_dir))


def report(rows: DataFrame, output_dir: Location, description: str) -> int:
    """Write invalid rows to `output_dir`, log a warning if there are any, and return the count."""
    count = write_table(rows, output_dir).count()
    if count:
        log.warning("%d %s", count, description)
    return count
