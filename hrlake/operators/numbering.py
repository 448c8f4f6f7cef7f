"""Dense, ordered numbering of a DataFrame without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
Here the rows are range-partitioned on the order keys, sorted inside each
range, and numbered by their position in the range plus the row count of all
earlier ranges. The per-range counts are one row per range, so the offset
table broadcast back is bounded by the number of ranges, not by the data.

The ranged rows, with their range and position, are written once to the
shared checkpoint folder and read back, so the counting pass and the
numbering pass see the very same ranges even if a task is retried, and the
input is computed only once. Number inside ``session.intermediate_copies`` to have
that copy removed once the result is stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.operators.joins import LOOKUP_MAX_ROWS
from hrlake.session import copy_location

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in its low 33 bits


def dense_number(
    df: DataFrame,
    order: list[str | Column],
    id_col: str,
    start: int | Column = 1,
    ranges: int | None = None,
    small: bool = False,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order``.

    The result equals ``start - 1 + row_number() OVER (ORDER BY order)``; the
    order keys should be unique so the numbering is reproducible. With
    ``small=True`` (lookups) the row count is checked first and, when it is
    at most ``LOOKUP_MAX_ROWS``, the plain window is used.
    """
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    if small and df.limit(LOOKUP_MAX_ROWS + 1).count() <= LOOKUP_MAX_ROWS:
        w = Window.orderBy(*order)
        return df.withColumn(id_col, (start_col - 1 + F.row_number().over(w)).cast("long"))

    spark = df.sparkSession
    n = ranges or max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    path = copy_location(spark, "numbering")
    mono = F.monotonically_increasing_id()
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mono", mono)
        .withColumn("_part", F.shiftright(F.col("_mono"), _POS_BITS))
        .withColumn("_pos", F.col("_mono").bitwiseAND((1 << _POS_BITS) - 1))
        .drop("_mono")
        .write.parquet(path)
    )
    fixed = spark.read.parquet(path)
    counts = fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per range: a single-partition running sum over them is small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        fixed.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (start_col + F.col("_off") + F.col("_pos")).cast("long"))
        .drop("_part", "_pos", "_off")
    )


def assign_review_ids(reviews: DataFrame, start: int = 1) -> DataFrame:
    """New dense ids for the distinct reviews, in (review_date, review_id) order."""
    distinct = reviews.select("review_id", "review_date").dropDuplicates(["review_id"])
    return dense_number(distinct, ["review_date", "review_id"], "new_id", start).select(
        "review_id", "new_id"
    )


ASSIGN_REVIEW_IDS_SQL = """
SELECT review_id, CAST(row_number() OVER (ORDER BY review_date, review_id) AS BIGINT) AS new_id
FROM (SELECT DISTINCT review_id, review_date FROM performance_reviews)
"""
