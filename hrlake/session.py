"""Session helpers: the shared checkpoint folder and fresh output locations."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``DataFrame.checkpoint`` writes to.

    Uses the session's ``spark.checkpoint.dir``, which a cluster points at
    shared storage. Only a local session without that setting gets a fresh
    temporary folder; a cluster session without it is an error, because a
    machine-local folder does not survive the loss of that machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
        configured = tempfile.mkdtemp(prefix="hrlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


_made: set[str] = set()
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def fresh_location(spark: SparkSession, kind: str) -> str:
    """A new, unused folder under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    location = f"{base}/{kind}-{uuid.uuid4().hex}"
    _made.add(location)
    return location


def discard(spark: SparkSession, location: str) -> None:
    """Remove a folder that ``fresh_location`` named in this run, once nothing reads it any more."""
    if location not in _made:
        raise ValueError(f"not a folder made by this run: {location}")
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    _made.discard(location)


def copy_location(spark: SparkSession, kind: str) -> str:
    """A new folder for an intermediate copy that a lazy result reads; it goes at
    the end of the ``intermediate_copies`` block around it, if there is one."""
    location = fresh_location(spark, kind)
    if (copies := _copies.get()) is not None:
        copies.append(location)
    return location


@contextmanager
def intermediate_copies(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate copies that operators make inside this block at its end.

    Store every result that reads them before that. Only copies made by the
    thread of the block count, so steps may run side by side.
    """
    copies: list[str] = []
    outer = _copies.set(copies)
    try:
        yield
    finally:
        _copies.reset(outer)
        for location in copies:
            discard(spark, location)


@contextmanager
def stored(df: DataFrame, kind: str) -> Iterator[DataFrame]:
    """``df`` on shared storage, for work that reads it several times; removed afterwards."""
    spark = df.sparkSession
    location = fresh_location(spark, kind)
    try:
        df.write.parquet(location)
        yield spark.read.schema(df.schema).parquet(location)
    finally:
        discard(spark, location)
