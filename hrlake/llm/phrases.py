"""Phrases that occur far more often than their parts would by chance.

Dynamic itemset counting finds the frequent phrases. The documents are dealt
into shards that are scanned in turn, over and over. Words are counted from the
first scan on; a longer phrase joins as soon as both phrases one word shorter
have reached the threshold, so several lengths are counted in one scan. Each
phrase leaves after one full cycle, when it has met every shard exactly once.
No scan counts a phrase that can't be frequent.

These scans count hashes. Two phrases with one hash can only seem more frequent
than they are, so a last scan spells out what seems frequent and counts that exactly.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.text import ascii_lower, present, ship_package
from hrlake.operators.joins import bounded_broadcast
from hrlake.session import discard, fresh_location

UNKNOWN = "und"
LONGEST = 5
SHARDS = 3
#: Places in the table of frequent phrases that every task holds, one byte each.
#: Two phrases in one place only make some scans count more than they need to.
SLOTS = 1 << 25
SLICE_BYTES = 4 << 20  # text that a task looks at together
BATCH_PHRASES = 1 << 16  # counted phrases that leave a task together
HELD_PHRASES = 1 << 19  # spelled phrases whose counts a task adds up before they leave it
TASKS_PER_CORE = 3  # of the last scan
PHRASE = ["lang", "words", "phrase"]
COUNTS = "lang string, words int, phrase string, n long"
HASHED = ["words", "hash"]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = (a * np.uint64(0x9E3779B97F4A7C15) ^ b) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ (out >> np.uint64(31))


def _hashed(words: pa.Array) -> np.ndarray:
    """A number for each word or language; an empty one has 0."""
    words = words.cast(pa.large_string())
    out = np.zeros(len(words), np.uint64)
    if not pc.any(pc.greater(pc.binary_length(words), 0)).as_py():
        return out
    ends = np.frombuffer(words.buffers()[1], np.int64)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[ends[0] : ends[-1]]
    starts, sizes = ends[:-1] - ends[0], np.diff(ends)
    factor = np.cumprod(np.full(sizes.max(), 0x9E3779B97F4A7C15, np.uint64))
    place = np.arange(len(data)) - np.repeat(starts, sizes)
    out[sizes > 0] = np.add.reduceat((data + np.uint64(1)) * factor[place], starts[sizes > 0])
    return out


def _whole(hashes: np.ndarray) -> np.ndarray:
    """The hashes as numbers of 63 bits, which Spark can hold."""
    return (hashes >> np.uint64(1)).astype(np.int64)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words in order, with the number of the piece and of the text that each is in."""
    pieces = pc.split_pattern(texts, "\n")
    row = pc.list_parent_indices(pieces).to_numpy()
    split = pc.ascii_split_whitespace(pc.list_flatten(pieces))
    words, piece = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(words, "")
    piece = piece.filter(real).to_numpy()
    return words.filter(real), piece, row[piece]


class Phrases(NamedTuple):
    """All phrases of one length in a slice of text that may be frequent."""

    length: int
    words: pa.Array  # of the whole slice
    langs: pa.Array  # of each word
    start: np.ndarray  # for each occurrence its first word
    ids: np.ndarray  # and its phrase
    hashes: np.ndarray  # for each phrase
    begun: np.ndarray  # the step from which it is counted

    def times(self) -> np.ndarray:
        return np.bincount(self.ids, minlength=len(self.hashes))


def possible_phrases(texts: pa.Array, langs: pa.Array, since: np.ndarray, longest: int) -> Iterator[Phrases]:
    """The phrases of each length, from single words on, whose parts are known.

    Texts hold pieces between line breaks; words lie between spaces and tabs.
    ``since``: for each slot the step from which its phrases may be part of
    longer ones, 0 for never.
    """
    words, piece_no, row = _split_words(texts)
    if not len(words):
        return
    spoken, coded = langs.dictionary_encode(), words.dictionary_encode()
    lang = spoken.indices.to_numpy()[row]
    tongue, vocabulary = _hashed(spoken.dictionary), _hashed(coded.dictionary)
    lang_of = pa.DictionaryArray.from_arrays(pa.array(lang), spoken.dictionary)

    start = np.arange(len(words))
    ids, distinct = pd.factorize(lang.astype(np.int64) * len(vocabulary) + coded.indices.to_numpy())
    del row, coded, lang
    hashes = _mixed(vocabulary[distinct % len(vocabulary)], tongue[distinct // len(vocabulary)])
    begun = np.zeros(len(distinct), np.int64)
    for length in range(1, longest + 1):
        if length > 1:
            following = np.flatnonzero((start[1:] == start[:-1] + 1) & (piece_no[start[:-1]] == piece_no[start[1:] + length - 2]))
            known = since[_whole(hashes) % len(since)]
            first, rest = ids[following], ids[following + 1]
            both = (known[first] > 0) & (known[rest] > 0)
            start, first, rest = start[following[both]], first[both].astype(np.int64), rest[both]
            if not len(start):
                return
            parts = len(hashes)
            ids, distinct = pd.factorize(first * parts + rest)
            first, rest = distinct // parts, distinct % parts
            begun = np.maximum(known[first], known[rest]).astype(np.int64)
            hashes = _mixed(hashes[first], hashes[rest])
        yield Phrases(length, words, lang_of, start, ids, hashes, begun)


def count_hashes(found: Iterator[Phrases], step: int, shards: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase occurs that is due in this ``step``, by length and hash."""
    for some in found:
        due = (some.begun <= step) & (step < some.begun + shards)
        counted = pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(np.count_nonzero(due), some.length, np.int32)),
                pa.array(_whole(some.hashes[due])),
                pa.array(some.times()[due]),
            ],
            names=[*HASHED, "n"],
        )
        for at in range(0, len(counted), BATCH_PHRASES):
            yield counted.slice(at, BATCH_PHRASES)


def count_phrases(found: Iterator[Phrases], since: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """How often each phrase occurs that has a place in ``since`` or is of the greatest
    length, spelled out; and the number of words of each language, as an empty phrase."""
    for some in found:
        if some.length == 1:
            spoken = some.langs.value_counts()
            lang, n = spoken.field("values").dictionary_decode(), spoken.field("counts")
            yield _spelled(lang, 0, pa.array([""] * len(n)), n)
        example = np.zeros(len(some.hashes), np.int64)
        example[some.ids[::-1]] = some.start[::-1]
        n = some.times()
        if some.length < longest:
            known = since[_whole(some.hashes) % len(since)] > 0
            example, n = example[known], n[known]
        for at in range(0, len(example), BATCH_PHRASES):
            first = example[at : at + BATCH_PHRASES]
            parts = [some.words.take(pa.array(first + i)) for i in range(some.length)]
            phrase = pc.binary_join_element_wise(*parts, pa.scalar(" ", pa.large_string())) if some.length > 1 else parts[0]
            lang = some.langs.take(pa.array(first)).dictionary_decode()
            yield _spelled(lang, some.length, phrase, pa.array(n[at : at + BATCH_PHRASES]))


def _spelled(lang: pa.Array, words: int, phrase: pa.Array, n: pa.Array) -> pa.RecordBatch:
    length = pa.array(np.full(len(n), words, np.int32))
    return pa.RecordBatch.from_arrays([lang.cast(pa.string()), length, phrase.cast(pa.string()), n], names=[*PHRASE, "n"])


def add_up(counted: Iterator[pa.RecordBatch], most: int = HELD_PHRASES) -> Iterator[pa.RecordBatch]:
    """The same counts, with those of one phrase added up over all slices of a task.

    About ``most`` rows are held at a time. When different phrases fill half of
    that, the rarer ones leave early and may come again.
    """
    held, rows = [], 0
    for batch in counted:
        held.append(batch)
        rows += len(batch)
        if rows >= most:
            sums = _sums(held)
            if len(sums) > most // 2:
                often = pc.greater(sums["n"], pc.quantile(sums["n"], 0.5, interpolation="higher")[0])
                yield from sums.filter(pc.invert(often)).to_batches(BATCH_PHRASES)
                sums = sums.filter(often)
            held, rows = sums.to_batches(), len(sums)
    if held:
        yield from _sums(held).to_batches(BATCH_PHRASES)


def _sums(counted: list[pa.RecordBatch]) -> pa.Table:
    sums = pa.Table.from_batches(counted).group_by(PHRASE, use_threads=False).aggregate([("n", "sum")])
    return sums.select([*PHRASE, "n_sum"]).rename_columns([*PHRASE, "n"])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Texts and their languages, about ``SLICE_BYTES`` at a time."""
    for batch in batches:
        text, lang = batch["text"].cast(pa.large_string()), batch["lang"]
        size = np.cumsum(pc.binary_length(text).to_numpy())
        cuts = np.searchsorted(size, np.arange(SLICE_BYTES, size[-1] if len(size) else 0, SLICE_BYTES)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(text)]):
            if a < b:
                yield text[a:b], lang[a:b]


def frequent_phrases(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    threshold: int = 100,
    longest: int = LONGEST,
    shards: int = SHARDS,
    slots: int = SLOTS,
) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words with at least ``threshold`` occurrences, as
    ``lang, words, phrase, n``, and the number of words of each language, as
    ``lang, n``.

    A to Z are lower-cased. Phrases never reach across ``. , ; : ! ?`` or a
    line break; words lie between spaces and tabs. Overlapping occurrences all
    count, and so do those in repeated rows. A null text is empty, a null
    language is ``und``. Other columns are ignored. All counts are exact.
    """
    spark = docs.sparkSession
    ship_package(spark)
    base, kept = fresh_location(spark, "phrases"), fresh_location(spark, "frequent-phrases")
    # Bucketed by hash, the counts of all steps add up without a shuffle.
    tally, buckets = f"phrases_{uuid.uuid4().hex}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        docs.select(
            F.coalesce(F.col(lang_col).cast("string"), F.lit(UNKNOWN)).alias("lang"),
            F.regexp_replace(ascii_lower(present(text_col)), r"[.,;:!?\x0A-\x0D]+", "\n").alias("text"),
            (F.monotonically_increasing_id() % shards).alias("shard"),
        )
        .write.partitionBy("shard")
        .parquet(f"{base}/texts")
    )
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{base}/texts")

    def table(known: Broadcast) -> np.ndarray:
        places, steps = known.value
        since = np.zeros(slots, np.uint8)
        since[places] = steps
        return since

    since = np.zeros(slots, np.uint8)
    step = last = 0
    while step < last + shards:
        places = np.flatnonzero(since)
        known = spark.sparkContext.broadcast((places.astype(np.int32), since[places]))

        def count(batches: Iterator[pa.RecordBatch], step: int = step, known: Broadcast = known) -> Iterator[pa.RecordBatch]:
            since = table(known)
            for text, lang in _slices(batches):
                # The last scan counts the longest phrases.
                yield from count_hashes(possible_phrases(text, lang, since, longest - 1), step, shards)

        (
            texts.where(F.col("shard") == step % shards)
            .select("lang", "text")
            .mapInArrow(count, "words int, hash long, n long")
            .groupBy(*HASHED)
            .agg(F.sum("n").alias("n"))
            .withColumn("step", F.lit(step))
            .write.partitionBy("step")
            .bucketBy(buckets, *HASHED)
            .saveAsTable(tally, "parquet", "append", path=f"{base}/counts")
        )
        # At most one row for each slot.
        reached = (
            spark.table(tally)
            .where(F.col("step") > step - shards)
            .groupBy(*HASHED)
            .agg(F.sum("n").alias("n"))
            .where(F.col("n") >= threshold)
            .groupBy((F.col("hash") % slots).alias("slot"))
            .agg(F.min("words").alias("words"))
            .toArrow()
        )
        slot, words = reached["slot"].to_numpy(), reached["words"].to_numpy()
        known.unpersist()
        step += 1
        since[slot[since[slot] == 0]] = step
        # Longer phrases that these scans count begin with the newest of their parts.
        last = max(last, int(since[slot[words < longest - 1]].max(initial=0)))
    places = np.flatnonzero(since)
    known = spark.sparkContext.broadcast((places.astype(np.int32), since[places]))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = table(known)
        slices = (possible_phrases(text, lang, since, longest) for text, lang in _slices(batches))
        yield from add_up(counted for found in slices for counted in count_phrases(found, since, longest))

    # Each task sends the phrases that it meets once. Their number grows with the texts, so
    # the number of tasks follows the cores instead.
    (
        texts.select("lang", "text")
        .coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        .mapInArrow(spell, COUNTS)
        .groupBy(*PHRASE)
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= threshold) | (F.col("words") == 0))
        .write.parquet(kept)
    )
    known.unpersist()
    spark.sql(f"DROP TABLE {tally}")
    discard(spark, base)
    counts = spark.read.schema(COUNTS).parquet(kept)
    return counts.where("words > 0"), counts.where("words = 0").select("lang", "n")


def collocations(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    threshold: int = 100,
    top: int = 2000,
    longest: int = LONGEST,
    shards: int = SHARDS,
    slots: int = SLOTS,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    Cutting a phrase in two gives parts with ``l`` and ``r`` occurrences. Of the
    ``n`` words of the language the phrase fills ``a`` places, and ``score`` is
    ``1000 * a * n / (l * r)``, rounded down, for the cut where that is lowest;
    of equal cuts the first counts. A phrase that always stands inside the same
    longer one is left out. The result has ``lang, rank, phrase, a, l, r, n,
    score``; equal scores rank by ``a``, then by the bytes of the phrase.
    ``frequent_phrases`` says how texts are read.
    """
    frequent, words = frequent_phrases(docs, text_col, lang_col, threshold, longest, shards, slots)
    long = frequent.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    split = F.split("phrase", " ")

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice(split, first, length), " ")

    cuts = long.select(
        "lang",
        "phrase",
        "a",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.col("words") - 1),
                lambda k: F.struct(k.alias("k"), part(F.lit(1), k).alias("left"), part(k + 1, F.col("words") - k).alias("right")),
            )
        ).alias("cut"),
    ).select("lang", "phrase", "a", "cut.*")
    times = frequent.select("lang", "phrase", "n")
    # The product of two counts may need more than 64 bits.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    thousandfold = (F.col("n").cast("decimal(19,0)") * 1000).cast("decimal(22,0)")
    scored = (
        cuts.join(times.toDF("lang", "left", "l"), ["lang", "left"])
        .join(times.toDF("lang", "right", "r"), ["lang", "right"])
        .join(bounded_broadcast(words), "lang")
        .withColumn("product", (wide["a"] * thousandfold).cast("decimal(38,0)"))
        .withColumn("parts", (wide["l"] * wide["r"]).cast("decimal(38,0)"))
        .withColumn("score", F.expr("product div parts"))
        .groupBy("lang", "phrase")
        .agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("best"))
        .select("lang", "phrase", "best.*")
    )
    inside = (
        long.where("words > 2")
        .select(
            "lang",
            "a",
            F.explode(
                F.flatten(
                    F.transform(
                        F.sequence(F.lit(2), F.col("words") - 1),
                        lambda size: F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: part(at, size)),
                    )
                )
            ).alias("phrase"),
        )
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    kept = scored.join(inside, ["lang", "phrase"], "left").where("around is null or around < a")
    # A language is ranked in parts first, so that no task sorts all its phrases.
    bucket = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(bucket)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


#: What ``collocations`` computes with its usual settings over ``documents``.
COLLOCATIONS_SQL = """
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(string_split_regex(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[.,;:!?\\x0A-\\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, [w for w in string_split_regex(piece, '[ \\t]') if w <> ''] AS words FROM pieces
), placed AS (
    SELECT lang, words, size, unnest(range(1, len(words) - size + 2)) AS start
    FROM worded, range(1, 6) sizes(size)
), counted AS (
    SELECT lang, size, array_to_string(words[start : start + size - 1], ' ') AS phrase, count(*)::HUGEINT AS n
    FROM placed GROUP BY ALL
), totals AS (
    SELECT lang, sum(n)::HUGEINT AS n FROM counted WHERE size = 1 GROUP BY lang
), frequent AS MATERIALIZED (
    SELECT * FROM counted WHERE n >= 100
), cuts AS (
    SELECT lang, size, phrase, n AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS k
    FROM frequent WHERE size > 1
), scored AS (
    SELECT c.lang, c.size, c.phrase, c.a, l.n AS l, r.n AS r, t.n, (1000 * c.a * t.n) // (l.n * r.n) AS score, k
    FROM cuts c
    JOIN frequent l ON l.lang = c.lang AND l.phrase = array_to_string(c.words[1 : k], ' ')
    JOIN frequent r ON r.lang = c.lang AND r.phrase = array_to_string(c.words[k + 1 :], ' ')
    JOIN totals t ON t.lang = c.lang
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY (1000 * c.a * t.n) // (l.n * r.n), k) = 1
), kept AS (
    SELECT * FROM scored s WHERE NOT EXISTS (
        SELECT 1 FROM frequent f WHERE f.lang = s.lang AND f.size > s.size AND f.n >= s.a
        AND contains(' ' || f.phrase || ' ', ' ' || s.phrase || ' '))
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase,
       a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n::BIGINT AS n, score::BIGINT AS score
FROM kept QUALIFY rank <= 2000
"""
