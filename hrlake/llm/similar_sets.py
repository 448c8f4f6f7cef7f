"""Near-duplicate documents: a similarity join on sets of word shingles.

Documents with the same set collapse to one representative. For the others, an
index lists the sets that hold a shingle together with its neighbour, by their
position in a fixed random order. Two sets that are similar enough share some of
their first neighbours, so positions beyond the first few are skipped
altogether, and so are sets too few of whose first neighbours occur anywhere
else, such as texts that have just a passage in common. Lists of the same
sets have the same answers, so one of them stands for all. Each list is then
answered as a whole: the overlaps of one set with all others are counted
through the index, and those of the set most like it follow by adding and
taking away only the shingles in which the two differ. Of each list only the
links that join its sets into groups leave the task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.components import connected_components
from hrlake.llm.text import ship_package
from hrlake.session import checkpoint_dir

#: Chance to overlook a pair of exactly the wanted similarity for want of shared
#: neighbours. It falls fast above that, and is nil for sets within the window.
MISSED = 1e-6
WINDOW = 24  # positions of each set that are looked at
#: A longer list is dealt out by pairs of its blocks.
BLOCK_SETS, BLOCK_SHINGLES = 2000, 2_000_000
SLICE_CHARS = 1 << 20  # text that a task splits into words at a time


def text_slices(batch: pd.DataFrame, chars: int = SLICE_CHARS) -> Iterator[pd.DataFrame]:
    """The rows of ``batch`` in order, in slices of about ``chars`` characters of text.

    The words, hashes and shingles of a text take many times its size.
    """
    filled = batch["text"].fillna("").str.len().cumsum() // chars
    for _, rows in batch.groupby(filled.to_numpy()):
        yield rows


def shingle_sets(texts: pd.Series, words: int) -> list[np.ndarray]:
    """For each text the sorted 64-bit hashes of its distinct shingles.

    A to Z are lower-cased, words are runs without ASCII white space. A text
    with fewer words is one shingle; one without any, or null, has none.
    """
    text = pc.ascii_lower(pc.fill_null(pa.array(texts, pa.large_string()), ""))
    split = pc.ascii_split_whitespace(text)
    flat, row = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    real = pc.not_equal(flat, "")
    coded = pc.filter(flat, real).dictionary_encode()
    row = row[real.to_numpy(zero_copy_only=False)]
    hashes = np.array([xxhash.xxh3_64_intdigest(w.encode()) for w in coded.dictionary.to_pylist()], np.uint64)
    h = hashes[coded.indices.to_numpy()] if len(hashes) else hashes
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))

    def joined(parts: list[np.ndarray]) -> np.ndarray:
        mixed = np.full(len(parts[0]), 0x9E3779B97F4A7C15, np.uint64)
        for part in parts:
            mixed = (mixed ^ part) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(29)
        return mixed

    runs = joined([h[i : len(h) - words + 1 + i] for i in range(words)]) if len(h) >= words else h[:0]
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= words:
            out.append(np.unique(runs[a : b - words + 1]))
        else:
            out.append(joined([h[i : i + 1] for i in range(a, b)]) if b > a else h[:0])
    return out


def fewer_runs(runs: int, places: int, similar: float) -> float:
    """The chance that ``places`` shingles of two sets, each common to both with
    the chance ``similar``, hold fewer than ``runs`` common neighbours."""
    state = {(0, False): 1.0}
    for _ in range(places):
        after: dict[tuple[int, bool], float] = {}
        for (found, last), p in state.items():
            for common, q in ((True, similar), (False, 1 - similar)):
                key = min(found + (common and last), runs), common
                after[key] = after.get(key, 0.0) + p * q
        state = after
    return sum(p for (found, _), p in state.items() if found < runs)


def packed(shingles: np.ndarray) -> bytes:
    """The upper 48 bits of each hash, plenty to tell the shingles of two texts apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def linked_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that join all sets linked with each other into groups.

    Two sets are linked when their intersection is at least ``percent`` of their
    union. The result has fewer pairs than there are sets.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    if n == 2:
        common = len(np.intersect1d(*sets, assume_unique=True))
        return [(0, 1)] if common and 100 * common >= percent * (sizes.sum() - common) else []
    shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
    holder = np.repeat(np.arange(n), sizes)
    by_shingle = np.argsort(codes, kind="stable")
    lists, first = holder[by_shingle], np.searchsorted(codes[by_shingle], np.arange(len(shingles) + 1))
    own = np.split(codes, np.cumsum(sizes)[:-1])

    def holders(of: np.ndarray) -> np.ndarray:
        """How many of the shingles ``of`` each set holds, through their lists."""
        length = first[of + 1] - first[of]
        at = np.repeat(first[of] - np.cumsum(length) + length, length) + np.arange(length.sum())
        return np.bincount(lists[at], minlength=n)

    group, waiting = np.arange(n), np.ones(n, bool)
    inside = np.zeros(len(shingles), bool)
    overlap, last, now = np.zeros(n, np.int64), codes[:0], int(sizes.argmax())
    for _ in range(n):
        inside[own[now]] = True
        gone = last[~inside[last]]
        inside[own[now]] = False
        inside[last] = True
        new = own[now][~inside[own[now]]]
        inside[last] = False
        if len(gone) + len(new) < len(own[now]):
            overlap = overlap - holders(gone) + holders(new)
        else:
            overlap = holders(own[now])
        last, waiting[now] = own[now], False
        linked = (overlap > 0) & (100 * overlap >= percent * (sizes + sizes[now] - overlap))
        groups = np.unique(group[linked])
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]
        now = int(np.where(waiting, overlap, -1).argmax())
    return [(i, g) for i, g in enumerate(group.tolist()) if i != g]


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80, words: int = 5, exact: bool = False
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` (size of its set) and
    ``component_id``, the smallest id reachable by links, its own included.

    Documents are linked when their sets of ``words``-word shingles have an
    intersection of at least ``percent`` of their union. Null texts and texts
    without words are linked with nothing. Rows with one id count as one node.
    A row with a null id links nothing, but gets the group of its set if there is
    one. Other columns are ignored.

    A pair of just the wanted similarity is overlooked with a chance of
    ``MISSED``. With ``exact`` none is: sets are then listed by every shingle
    among their first ones that a similar set can't do without, which takes more
    lists the longer a text is. At 66 percent or less this always holds.
    """
    exact = exact or percent <= 66
    ship_package(docs.sparkSession)
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def places(size: int) -> int:
        """How many of a set's first shingles are looked at; with ``exact``, any similar set has one of them."""
        return size - -(-size * percent // 100) + 1 if exact else WINDOW

    shared = max(k for k in range(1, WINDOW) if k == 1 or fewer_runs(k, WINDOW, percent / 100) <= MISSED)

    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in (rows for batch in batches for rows in text_slices(batch)):
            sets = shingle_sets(some["text"], words)
            yield pd.DataFrame(
                {
                    "doc_id": some["doc_id"].array,
                    "n": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                    "window": [s[: places(len(s))].view(np.int64) for s in sets],
                }
            )

    # As text, ids stay whole numbers in pandas even where some are null.
    named = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    summary = named.mapInPandas(summarise, "doc_id string, n long, digest binary, window array<long>")
    summary = summary.withColumn("doc_id", F.col("doc_id").cast("long")).checkpoint()
    sets = summary.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("window").alias("window")
    )
    neighbours = F.transform(
        F.sequence(F.lit(1), F.size("window") - 1),
        lambda i: F.struct(i.alias("at"), F.xxhash64(F.element_at("window", i), F.element_at("window", i + 1)).alias("list")),
    )
    alone = F.transform("window", lambda shingle, i: F.struct((i + 1).alias("at"), shingle.alias("list")))
    # Without ``exact``, different sets of one or two shingles are never similar enough.
    listed = sets if exact else sets.where("size(window) > 2")
    first = listed.select("rep", "n", F.explode(alone if exact else neighbours).alias("p")).select("rep", "n", "p.*")
    lists = (
        first.groupBy("list")
        .agg(F.count(F.lit(1)).alias("sets"), F.sum("n").alias("size"), F.bit_xor(F.xxhash64("rep")).alias("who"))
        .where("sets > 1")
        # Only a few lists hold the same sets: as many as one set is in.
        .withColumn("head", F.min("list").over(Window.partitionBy("who", "sets", "size")) == F.col("list"))
    )
    blocks = F.ceil(F.greatest(F.col("sets") / BLOCK_SETS, F.col("size") / BLOCK_SHINGLES)).cast("int")
    seen = F.least("n", F.lit(WINDOW))
    wanted = F.lit(1) if exact else F.greatest(F.lit(1), F.least(F.lit(shared), seen - 1 - 2 * F.ceil(seen * (100 - percent) / 100)))
    posts = (
        first.join(lists, "list")
        .groupBy("rep")
        .agg(F.first("n").alias("n"), F.array_sort(F.collect_list(F.struct("at", "list", blocks.alias("blocks"), "head"))).alias("places"))
        .where(F.size("places") >= wanted)
        .select(F.col("rep").alias("doc_id"), F.filter("places", lambda p: p["head"]).alias("places"))
    )

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for some in (rows for batch in batches for rows in text_slices(batch)):
            out = []
            for doc_id, s, found in zip(some["doc_id"], shingle_sets(some["text"], words), some["places"]):
                data = packed(s)
                for at in found:
                    block = xxhash.xxh3_64_intdigest(str(doc_id)) % at["blocks"]
                    for other in range(at["blocks"]):
                        out.append((at["list"], min(block, other), max(block, other), doc_id, data))
            yield pd.DataFrame(out, columns=["list", "block", "other", "doc_id", "members"])

    cell = ["list", "block", "other"]
    posted = (
        rows.join(posts, "doc_id")
        .mapInPandas(post, "list long, block int, other int, doc_id long, members binary")
        .repartition(*cell)
        .sortWithinPartitions(*cell)
    )

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, ids, members = None, [], []

        def links() -> pd.DataFrame:
            found = linked_sets(members, percent) if len(members) > 1 else []
            return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

        for batch in batches:
            done = []
            for *here, doc_id, data in batch.itertuples(index=False, name=None):
                if here != key:
                    done.append(links())
                    key, ids, members = here, [], []
                ids.append(doc_id)
                members.append(unpacked(data))
            if done:
                yield pd.concat(done)
        yield links()

    groups = connected_components(posted.mapInPandas(answer, "a long, b long"))
    answers = sets.select("digest", "rep").join(groups, F.col("rep") == F.col("node"), "left")
    answers = answers.select("digest", F.coalesce("component", "rep").alias("component_id"))
    return summary.join(answers, "digest", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def drop_similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` with one document of each group, all columns kept.

    Null texts, texts without words and rows without an id stay. Of repeated
    rows with one id all stay or none.
    """
    groups = similar_documents(docs, id_col, text_col, percent)
    dropped = groups.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(dropped, id_col, "left_anti").select(*docs.columns)
