"""Running totals per key that stay balanced when one key holds most rows.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task, so a key with a third of the table would be sorted by one task. Instead
the rows are range-partitioned on (key, order) into equal chunks, which may
split a hot key over many chunks:

1. each row gets its chunk; the chunked rows are written once to the shared
   checkpoint folder and read back, so every later step sees the same chunks;
2. a window over (key, chunk) computes the running total inside the chunk;
   no such group exceeds one chunk;
3. only the first and last key of each chunk can continue across a chunk
   border, so the carry-in from earlier chunks is computed on a summary of at
   most two rows per chunk and broadcast back; its size is bounded by the
   number of chunks, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.session import copy_location


def running_totals(
    df: DataFrame,
    key: str,
    order: list[str],
    values: dict[str, str],
    chunks: int | None = None,
    copies: bool = False,
) -> DataFrame:
    """Add, for each ``column -> prefix`` in ``values``, ``<prefix>_sum`` and
    ``<prefix>_n``: the sum and count of the non-null values of ``column`` over
    the rows of the same ``key`` up to and including this row, in ``order``.

    ``order`` must be unique within a key. Rows with a NULL key are dropped.
    With ``copies=True``, rows equal in (key, order) are copies of one row
    and count once; they are collapsed inside the ranges, where copies
    already meet, so this costs no extra shuffle.
    """
    spark = df.sparkSession
    n_chunks = chunks or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    sort_cols = [key, *order]
    path = copy_location(spark, "running")
    ranged = df.where(F.col(key).isNotNull()).repartitionByRange(n_chunks, *sort_cols)
    if copies:
        ranged = ranged.dropDuplicates(sort_cols)
    ranged.withColumn("_chunk", F.spark_partition_id()).write.parquet(path)
    chunked = spark.read.parquet(path)

    within = Window.partitionBy(key, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = chunked
    for col, p in values.items():
        local = local.withColumn(
            f"_ls_{p}", F.coalesce(F.sum(col).over(within), F.lit(0))
        ).withColumn(f"_ln_{p}", F.count(col).over(within))

    # Chunk totals for the first and last key of every chunk: <= 2 rows per chunk.
    totals_cols = [c for p in values.values() for c in (f"_cs_{p}", f"_cn_{p}")]
    ends = chunked.groupBy("_chunk").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    border = (
        chunked.join(F.broadcast(ends), "_chunk")
        .where((F.col(key) == F.col("_first")) | (F.col(key) == F.col("_last")))
        .groupBy("_chunk", key)
        .agg(
            *[
                agg
                for col, p in values.items()
                for agg in (
                    F.coalesce(F.sum(col), F.lit(0)).alias(f"_cs_{p}"),
                    F.count(col).alias(f"_cn_{p}"),
                )
            ]
        )
    )
    earlier = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = border.select(
        key,
        "_chunk",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias("_carry" + c[2:]) for c in totals_cols],
    )

    out = local.join(F.broadcast(carry), [key, "_chunk"], "left")
    for p in values.values():
        out = out.withColumn(
            f"{p}_sum", F.col(f"_ls_{p}") + F.coalesce(F.col(f"_carrys_{p}"), F.lit(0))
        ).withColumn(f"{p}_n", F.col(f"_ln_{p}") + F.coalesce(F.col(f"_carryn_{p}"), F.lit(0)))
    drop = ["_chunk"] + [
        c for p in values.values() for c in (f"_ls_{p}", f"_ln_{p}", f"_carrys_{p}", f"_carryn_{p}")
    ]
    return out.drop(*drop)
