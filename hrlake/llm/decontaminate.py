"""Benchmark items that documents contain, found by MinHash containment search.

A short item inside a long document has almost no Jaccard similarity with it,
so comparing sketches of both sides finds nothing. Only items are sketched
here: items are partitioned by size, and an item's sketch holds the smallest
hashes of its shingles, as many as its partition needs so that no document can
contain the wanted share of the item and miss them all. Documents stream past
the sketches once, whatever their length. For the pairs found, a second pass
over just those documents counts the item's shingles that they really hold.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.llm.text import present
from hrlake.operators.joins import bounded_broadcast
from hrlake.session import checkpoint_dir

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Largest size, in shingles, of each partition of the items. The last bound is open.
SIZE_BOUNDS = (8, 16, 32, 64, 128, 256, 512, 1024)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: Column, n: int) -> Column:
    """Runs of ``n`` words as structs; a shorter text is one run, padded with nulls."""
    count = F.greatest(F.size(words) - (n - 1), F.least(F.size(words), F.lit(1)))
    return F.arrays_zip(*[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(n)])


def _row_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart: their id or, without one, their text."""
    return F.coalesce(F.concat(F.lit("="), F.col(id_col).cast("string")), F.md5(present(text_col).cast("binary")))


def _exploded(df: DataFrame, key: str, text_col: str, lengths: list[int]) -> DataFrame:
    """All runs of each of the ``lengths``, with their hash."""
    words = df.select(key, _words(present(text_col)).alias("words"))
    hashes = [
        words.select(key, F.explode(_shingles(F.col("words"), n)).alias("run")).select(
            key, F.xxhash64("run").alias("hash"), F.concat_ws(" ", "run.*").alias("run")
        )
        for n in lengths
    ]
    return reduce(DataFrame.union, hashes)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    threshold: float = CONTAINMENT,
    n: int = SHINGLE_WORDS,
) -> DataFrame:
    """Pairs ``doc_id, item_id, containment``: the share of the item's distinct
    ``n``-word shingles that the document holds, where it is ``threshold`` or more.

    Words are runs of letters and digits, in lower case. An item of fewer than
    ``n`` words is one shingle of all its words and is found wherever they stand
    in a row. One of a single word matches only a document that consists of it,
    since it says nothing inside a longer one. Null texts, and texts without
    words, match nothing. Repeated rows with one id count as one document or
    item; documents without an id are told apart by their text.
    """
    return _contained(docs, items, id_col, text_col, item_id_col, item_text_col, threshold, n).drop("key")


def _contained(
    docs: DataFrame, items: DataFrame, id_col: str, text_col: str, item_id_col: str, item_text_col: str, threshold: float, n: int
) -> DataFrame:
    """``contained_items`` with the ``key`` of each document."""
    checkpoint_dir(docs.sparkSession)
    sized = items.select(F.col(item_id_col).alias("item_id"), F.col(item_text_col).alias("text"))
    words = F.size(_words(present("text")))
    length = F.when(words == 1, n).otherwise(F.least(words, F.lit(n)))
    sized = sized.where(words > 0).withColumn("length", length)
    lengths = sorted(row[0] for row in sized.select("length").distinct().collect()) or [n]  # at most n numbers
    parts = [_exploded(sized.where(F.col("length") == k), "item_id", "text", [k]) for k in lengths]
    shingles = reduce(DataFrame.union, parts).distinct().checkpoint()
    by_item = shingles.groupBy("item_id").agg(F.array_sort(F.collect_set("hash")).alias("hashes"))
    size = F.size("hashes")
    enough = F.floor(size * (1 - threshold) + 1e-9) + 1
    for bound in reversed(SIZE_BOUNDS):
        enough = F.when(size <= bound, math.floor(bound * (1 - threshold) + 1e-9) + 1).otherwise(enough)
    sketches = by_item.select(
        "item_id", F.explode(F.slice("hashes", F.lit(1), enough.cast("int"))).alias("hash")
    )
    named = docs.select(_row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    found = (
        _exploded(named, "key", "text", lengths)
        .join(bounded_broadcast(sketches), "hash")
        .select("key", "item_id")
        .distinct()
        .checkpoint()
    )
    suspects = bounded_broadcast(found.select("key").distinct())
    sizes = shingles.groupBy("item_id").agg(F.count(F.lit(1)).alias("size"))
    suspected = named.join(suspects, "key", "left_semi")
    held = (
        _exploded(suspected, "key", "text", lengths)
        .join(bounded_broadcast(shingles), ["hash", "run"])
        .groupBy("key", "item_id", "run")
        .agg(F.lit(1).alias("one"))
        .groupBy("key", "item_id")
        .agg(F.count(F.lit(1)).alias("held"))
    )
    return (
        held.join(found, ["key", "item_id"])
        .join(bounded_broadcast(sizes), "item_id")
        .where(F.col("held") >= threshold * F.col("size") - 1e-9)
        .join(suspected.select("key", "doc_id").distinct(), "key")
        .select("key", "doc_id", "item_id", (F.col("held") / F.col("size")).alias("containment"))
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """The rows of ``docs`` that contain no item, all columns kept.

    Rows with one id go together if any of them contains an item. A row without
    an id is judged by its own text; null and empty texts stay.
    """
    hits = _contained(docs, items, id_col, text_col, item_id_col, item_text_col, CONTAINMENT, SHINGLE_WORDS).select("key").distinct()
    return docs.withColumn("key", _row_key(id_col, text_col)).join(hits, "key", "left_anti").select(*docs.columns)
