"""Exact duplicates: rows whose texts are the same after lower-casing A to Z.

Rows are grouped by a 128-bit digest of the normalised text together with the
text itself, so Spark compares the bytes of every pair of rows that it puts
into one group, and two texts with the same digest stay apart. Copies collapse
inside each task before the shuffle, so a text that fills a third of the table
sends one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.text import ascii_lower, present
from hrlake.session import checkpoint_dir


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    digest: Callable[[Column], Column] = F.md5,
) -> DataFrame:
    """One row per row of ``docs``: its id (as ``doc_id``), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.

    ``keep`` names the id that stays in each group, ``"smallest"`` or
    ``"largest"``. A null text counts as empty, so null and empty texts form
    one group. Repeated rows with one id count towards the group size and get
    the same answer. A null id never stays unless its whole group has none;
    then ``keep_id`` is null and ``kept`` is true. Other columns are ignored.
    """
    body = ascii_lower(present(text_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), body.alias("body")).select(
        "doc_id",
        "body",
        digest(F.col("body").cast("binary")).alias("digest"),
        F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"),
    )
    pick = {"smallest": F.min, "largest": F.max}[keep]
    # The second digest only tells apart texts that share the first one when
    # the groups meet their rows again; the texts themselves decide the groups.
    texts = rows.groupBy("digest", "text_sha256", "body").agg(
        F.count(F.lit(1)).alias("group_size"), pick("doc_id").alias("keep_id")
    )
    groups = texts.drop("body")
    return (
        rows.drop("body")
        .join(groups, ["digest", "text_sha256"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each text, with all columns: the row with the smallest id.

    Of several rows with that id and text, any one stays. Rows that share an id
    but not their text are judged each on its own.
    """
    checkpoint_dir(docs.sparkSession)
    changed = (
        exact_duplicates(docs, id_col, text_col)
        .groupBy(F.col("doc_id").alias("known_id"), F.col("text_sha256").alias("known_text"))
        .agg(F.first("kept").alias("kept"), F.count(F.lit(1)).alias("rows"))
        .where("not kept or rows > 1")
        .checkpoint()
    )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("row_id"),
        F.sha2(ascii_lower(present(text_col)).cast("binary"), 256).alias("row_text"),
    )
    same = F.col("row_id").eqNullSafe(F.col("known_id")) & (F.col("row_text") == F.col("known_text"))
    single = rows.join(changed, same, "left_anti")
    repeated = rows.join(changed.where("kept"), same, "left_semi").dropDuplicates(["row_id", "row_text"])
    return single.unionByName(repeated).select("row.*")
