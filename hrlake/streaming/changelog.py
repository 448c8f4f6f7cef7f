"""Keyed result tables maintained by streaming queries.

A streaming aggregation in update mode emits, for each micro-batch, the
current row of every key that changed. ``ChangeLog`` stores each batch's rows
in its own folder, ``<path>/batch=<id>``, and reading the table resolves each
key to its row from the newest complete batch. The cost of a batch is
proportional to the keys it changed, not to the size of the table. A batch
replayed after a stop, during its write or before its commit, is written anew
in place of what it left, so each batch counts once.

Now and then the table as of some batch is stored in ``<path>/_folded/upto=<id>``.
Reading starts from the newest of these, so its cost does not grow with the
age of the stream. Older batches are not read any more and may be removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hrlake.model import SCHEMAS


class ChangeLog:
    def __init__(self, path: str, keys: list[str], fold_after: int = 20):
        self.path = path.rstrip("/")
        self.keys = keys
        self.fold_after = fold_after

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch={int(batch_id)}")

    def _complete(self, spark: SparkSession, kind: str) -> list[int]:
        """The ids of the folders ``<kind>=<id>`` whose write has ended."""
        marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}=*/_SUCCESS")
        found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
        return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in found or [])

    def _newest(self, spark: SparkSession, upto: int | None = None) -> DataFrame:
        """Each key's row from the newest batch, up to ``upto``, that changed it; with ``batch``."""
        folded = max(self._complete(spark, "_folded/upto"), default=-1)
        later = [b for b in self._complete(spark, "batch") if b > folded and (upto is None or b <= upto)]
        parts = []
        if folded >= 0:
            parts.append(spark.read.parquet(f"{self.path}/_folded/upto={folded}"))
        if later or not parts:
            log = spark.read.option("basePath", self.path).parquet(*[f"{self.path}/batch={b}" for b in later])
            parts.append(log.withColumn("batch", F.col("batch").cast("long")))
        rows = reduce(DataFrame.unionByName, parts)
        latest = F.max_by(F.struct(*[F.col(c) for c in rows.columns if c not in self.keys]), F.col("batch"))
        return rows.groupBy(*self.keys).agg(latest.alias("_row")).select(*self.keys, "_row.*")

    def fold(self, spark: SparkSession) -> None:
        """Store the table once ``fold_after`` batches have come since the last time.

        The newest batch stays out, as a stream stopped before its commit writes it anew.
        """
        folded = max(self._complete(spark, "_folded/upto"), default=-1)
        later = [b for b in self._complete(spark, "batch") if b > folded][:-1]
        if len(later) >= self.fold_after:
            self._newest(spark, later[-1]).write.mode("overwrite").parquet(f"{self.path}/_folded/upto={later[-1]}")

    def read(self, spark: SparkSession) -> DataFrame:
        """The table: each key's row from the newest batch that changed it."""
        return self._newest(spark).drop("batch")


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``table`` rows arriving as Parquet files at ``path`` as a stream.

    ``path`` is a folder new files land in, or a single file (read as a
    one-file stream).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(_as_stream_path(spark, path))


def _as_stream_path(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        # The file source lists a folder or a glob; a one-name glob selects the file.
        parent, name = path.rstrip("/").rsplit("/", 1)
        return f"{parent}/{{{name}}}"
    return path


def run_until_caught_up(
    stream: DataFrame, sink: ChangeLog, checkpoint: str | None, name: str
) -> StreamingQuery:
    """Process every row available now in update mode into ``sink``, then stop.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch. By default it lies beside the batches, so each result has its own.
    """
    location = checkpoint or f"{sink.path}/_checkpoint"
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", location)
        .trigger(availableNow=True)
        .queryName(name)
        .start()
    )
    query.awaitTermination()
    sink.fold(stream.sparkSession)
    return query
