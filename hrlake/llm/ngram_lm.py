"""A Kneser-Ney language model of word pairs and spellings, and log-probabilities of texts.

A text is a sequence of words and one end, and each of them is predicted from
the word before it. Counts of pairs, less a discount, are interpolated with
the number of different words that each word follows, and these with a model
of spelling, in which each character is predicted from the three before it.
All levels use modified Kneser-Ney discounts.

Spark counts the words and gives each a number: its place among the sorted
hashes of all words. The pairs of every batch of texts are dealt out once by
pair. Each part counts its pairs, and later scores them where they lie, so no
machine holds all pairs. What every machine holds grows with the distinct words
and n-grams of characters: sorted arrays in files, which executors fetch once
and their workers memory-map.
"""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hrlake.llm.text import ship_package
from hrlake.session import checkpoint_dir

ORDER = 4
UNICODE = 0x110000
BATCH_ROWS = 4000  # texts whose words a worker holds at once


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of some texts, the end as the empty word; and for each token its word and text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    rows, flat = pc.list_parent_indices(words).to_numpy(), pc.list_flatten(words)
    full = pc.not_equal(flat, "")
    coded = pa.concat_arrays([pa.array([""], flat.type), flat.filter(full)]).dictionary_encode()
    rows = rows[full.to_numpy(zero_copy_only=False)]
    ends = np.searchsorted(rows, np.arange(len(texts)), "right")
    return coded.dictionary, np.insert(coded.indices.to_numpy()[1:], ends, 0), np.insert(rows, ends, np.arange(len(texts)))


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (b.slice(i, BATCH_ROWS) for b in batches for i in range(0, len(b), BATCH_ROWS))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, c``: every word of ``text``, and how often the rows to ``learn`` have it."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            words, word, row = _tokens(batch["text"])
            learn = batch["learn"].to_numpy(zero_copy_only=False)
            c = np.bincount(word[learn[row]], minlength=len(words))
            yield from pa.table({"word": words, "c": c}).to_batches(max_chunksize=200_000)

    return docs.select("text", "learn").mapInArrow(count, "word string, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _hashes(words: pa.Array | pd.Series) -> np.ndarray:
    """Sixty-three bits of hash for each word, so that signed and unsigned order agree."""
    return pd.util.hash_array(np.asarray(words, dtype=object), categorize=False) >> np.uint64(1)


def _ngrams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The last four characters up to each character and the end of all words, and
    where each word's begin. A word is bounded by zeros."""
    pad = "\0" * (ORDER - 1)
    text = "".join([f"{pad}{w.replace(chr(0), chr(UNICODE - 1))}\0" for w in words])
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    lengths = np.array([len(w) + 1 for w in words])
    starts = np.cumsum(lengths) - lengths
    places = np.arange(lengths.sum()) + np.repeat(np.arange(len(words)) * (ORDER - 1), lengths)
    return np.lib.stride_tricks.sliding_window_view(codes, ORDER)[places], starts


def _keys(grams: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of characters."""
    key = np.full(len(grams), grams.shape[1] + 1, np.uint64)
    for column in grams.T:
        key = (key ^ column) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key


class SpellingModel:
    """Interpolated probabilities and back-off weights by the hash of the n-gram, as sorted arrays."""

    def __init__(self, arrays: dict[str, np.ndarray]) -> None:
        self.arrays = arrays

    @classmethod
    def of_counts(cls, grams: np.ndarray, counts: np.ndarray) -> SpellingModel:
        """From the distinct n-grams of highest order, a row each, and how often each occurs."""
        levels = {ORDER: (grams, counts.astype(np.float64))}
        for n in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before them
            longer = levels[n + 1][0][:, 1:]
            _, first, kinds = np.unique(_keys(longer), return_index=True, return_counts=True)
            levels[n] = (longer[first], kinds.astype(np.float64))
        arrays: dict[str, np.ndarray] = {}
        for n in range(1, ORDER + 1):
            grams, c = levels[n]
            often = [float((c == i).sum()) for i in range(5)]
            y = often[1] / max(1.0, often[1] + 2 * often[2])
            cut = [0.0] + [min(max(i - (i + 1) * y * often[i + 1] / max(1.0, often[i]), 0.0), i) for i in (1, 2, 3)]
            discount = np.array(cut)[np.minimum(c, 3).astype(int)]
            contexts, which = np.unique(_keys(grams[:, :-1]), return_inverse=True)
            total = np.bincount(which, c, len(contexts))
            backoff = np.bincount(which, discount, len(contexts)) / np.maximum(total, 1)
            chance = (c - discount) / total[which] + backoff[which] * cls(arrays)._chance(grams[:, 1:])
            keys = _keys(grams)
            order = np.argsort(keys)
            arrays[f"grams{n}"], arrays[f"chance{n}"] = keys[order], chance[order]
            arrays[f"contexts{n}"], arrays[f"backoff{n}"] = contexts, backoff
        return cls(arrays)

    def _chance(self, grams: np.ndarray) -> np.ndarray:
        n = grams.shape[1]
        if n == 0 or not self.arrays:
            return np.full(len(grams), 1 / UNICODE)
        known, at = _find(self.arrays[f"grams{n}"], _keys(grams))
        out = np.ones(len(grams))
        out[known] = self.arrays[f"chance{n}"][at[known]]
        if not known.all():
            rest = grams[~known]
            seen, at = _find(self.arrays[f"contexts{n}"], _keys(rest[:, :-1]))
            weight = np.ones(len(rest))
            weight[seen] = self.arrays[f"backoff{n}"][at[seen]]
            out[~known] = weight * self._chance(rest[:, 1:])
        return out

    def log10(self, words: list[str]) -> np.ndarray:
        """The log-probability of each word, its end included."""
        if not words:
            return np.zeros(0)
        grams, starts = _ngrams(words)
        _, first, which = np.unique(_keys(grams), return_index=True, return_inverse=True)
        return np.add.reduceat(np.log10(np.maximum(self._chance(grams[first]), 1e-300))[which], starts)

    def save(self, folder: Path, name: str) -> list[Path]:
        """Write a file for each array; the files."""
        files = [folder / f"{name}.{part}.npy" for part in self.arrays]
        for file, values in zip(files, self.arrays.values()):
            np.save(file, values)
        return files

    @classmethod
    def mapped(cls, folder: str, name: str) -> SpellingModel:
        return cls({f.name.split(".")[1]: np.load(f, mmap_mode="r") for f in Path(folder).glob(f"{name}.*.npy")})


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), bool), np.zeros(len(wanted), int)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return keys[at] == wanted, at


@lru_cache(maxsize=2)
def _mapped(name: str) -> SpellingModel:
    """The shared model of that name, opened once by each worker process."""
    return SpellingModel.mapped(SparkFiles.getRootDirectory(), name)


def fit_spelling(vocabulary: DataFrame) -> SpellingModel:
    """Fit a model on ``word, c``: the distinct words of a corpus and their counts."""

    def ngrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = batch["word"].tolist()
            if not words:
                continue
            grams, starts = _ngrams(words)
            _, first, which = np.unique(_keys(grams), return_index=True, return_inverse=True)
            weights = np.repeat(batch["c"].to_numpy(), np.diff(starts, append=len(grams)))
            halves = grams[first].astype(np.int64)
            yield pd.DataFrame(
                {
                    "head": halves[:, 0] << 32 | halves[:, 1],
                    "tail": halves[:, 2] << 32 | halves[:, 3],
                    "c": np.bincount(which, weights, len(first)).astype(np.int64),
                }
            )

    counted = vocabulary.mapInPandas(ngrams, "head long, tail long, c long").groupBy("head", "tail").agg(F.sum("c").alias("c"))
    table = counted.toPandas().sort_values(["head", "tail"])
    halves = table[["head", "tail"]].to_numpy(np.int64)
    grams = np.stack([halves[:, 0] >> 32, halves[:, 0], halves[:, 1] >> 32, halves[:, 1]], axis=1).astype(np.uint32)
    return SpellingModel.of_counts(grams, table["c"].to_numpy())


def _share(spark: SparkSession, files: Iterable[Path]) -> None:
    """Hand files to the executors, which find them by name."""
    for file in files:
        spark.sparkContext.addFile(str(file))


def _discounts(often: np.ndarray) -> np.ndarray:
    """What to take off counts of 0, 1, 2 and more, from how many counts are 1, 2, 3 and 4."""
    y = often[0] / max(1, often[0] + 2 * often[1])
    return np.array([0.0] + [min(max(i - (i + 1) * y * often[i] / max(1, often[i - 1]), 0.0), i) for i in (1, 2, 3)])


def _column(name: str, kind: str) -> np.ndarray:
    """A shared array with a value for each word, by its number."""
    return np.memmap(SparkFiles.get(name), kind, "r")


class _Words:
    """Files with a value for each word, in the order of the words' hashes."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.name, self.size = spark, f"words-{uuid.uuid4().hex}", 0
        self.folder = Path(tempfile.mkdtemp(prefix="words-"))

    def write(self, parts: Iterable[dict[str, np.ndarray]]) -> None:
        """Append the values of each part in turn to the file of their name."""
        for part in parts:
            for column, values in part.items():
                with open(self.folder / f"{self.name}.{column}", "ab") as f:
                    f.write(np.ascontiguousarray(values).tobytes())

    def read(self, column: str, kind: str) -> np.ndarray:
        return np.memmap(self.folder / f"{self.name}.{column}", kind, "r")

    def share(self, *columns: str) -> None:
        _share(self.spark, [self.folder / f"{self.name}.{column}" for column in columns])


def _number_words(spark: SparkSession, vocabulary: DataFrame, spelling: str) -> _Words:
    """Arrays ``hash``, ``count`` and ``spelled`` (log10) of all words, shared with the executors."""

    def order(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapped = _mapped(spelling)
        for batch in batches:
            yield pd.DataFrame(
                {"hash": _hashes(batch["word"]).astype(np.int64), "c": batch["c"], "spelled": mapped.log10(batch["word"].tolist())}
            )

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = {"hash": "<i8", "c": "<i8", "spelled": "<f4"}
        if not (found := list(batches)):
            return
        rows = pd.concat(found).sort_values("hash")
        yield pd.DataFrame({name: [rows[name].to_numpy().astype(kind).tobytes()] for name, kind in kinds.items()})

    hashed = vocabulary.mapInPandas(order, "hash long, c long, spelled double").checkpoint()
    parts = hashed.repartitionByRange("hash").mapInPandas(pack, "hash binary, c binary, spelled binary")
    words = _Words(spark)
    words.write(
        {"hash": np.frombuffer(p.hash, "<i8"), "count": np.frombuffer(p.c, "<i8"), "spelled": np.frombuffer(p.spelled, "<f4")}
        for p in parts.toLocalIterator()
    )
    if (file := words.folder / f"{words.name}.hash").exists():
        words.size = file.stat().st_size // 8
        words.share("hash", "count")
    return words


def _packed(value: object) -> bytes:
    import zstandard

    return zstandard.ZstdCompressor(level=1).compress(pickle.dumps(value, pickle.HIGHEST_PROTOCOL))


def _unpacked(data: bytes) -> object:
    import zstandard

    return pickle.loads(zstandard.ZstdDecompressor().decompress(data))


def _deal_pairs(docs: DataFrame, name: str, unigram: int, parts: int) -> RDD:
    """Word pairs of all texts, dealt out by pair: ``part, (batch, pairs, uses, texts, learn)``.

    ``pairs`` are distinct and sorted; each has ``uses`` entries in ``texts``,
    places within the batch. One more block for each batch has the ids of its
    texts and what is known without pairs: tokens, known tokens and the base score.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = _column(f"{name}.hash", "<i8"), _column(f"{name}.count", "<i8")
        for i, batch in enumerate(_slices(batches)):
            at = TaskContext.get().partitionId() << 32 | i
            distinct, word, row = _tokens(batch["text"])
            ids = np.searchsorted(hashes, _hashes(distinct).astype(np.int64))
            c, n = counts[ids], len(batch)
            base = np.log10((c + 1) / unigram)
            table = pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.bincount(row, minlength=n),
                    "n_known": np.bincount(row, (c > 0)[word], n).astype(np.int64),
                    "base_score": np.bincount(row, base[word], n),
                }
            )
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema) as out:
                out.write_table(table)
            blocks = [(at % parts, (at, sink.getvalue().to_pybytes()))]
            token = ids[word].astype(np.uint64)
            before = np.roll(token, 1)
            before[np.flatnonzero(np.diff(row, prepend=-1))] = ids[0]  # a text starts after an end
            pair = before << np.uint64(32) | token
            part = ((pair * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(parts)
            order = np.lexsort((pair, part))
            pair, row = pair[order], row[order].astype(np.uint16)
            learn = np.packbits(batch["learn"].to_numpy(zero_copy_only=False))
            bounds = np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                if a < b:
                    first = np.flatnonzero(np.diff(pair[a:b], prepend=~pair[a]))
                    keys, uses = pair[a:b][first], np.diff(first, append=b - a).astype(np.uint32)
                    # Bytes of one weight lie together, and most of them are zero: they are compressed on the way.
                    steps = np.stack([np.diff(keys >> np.uint64(32), prepend=np.uint64(0)), keys & np.uint64(0xFFFFFFFF)])
                    planes = steps.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
                    blocks.append((k, (at, planes, uses.view(np.uint8).reshape(-1, 4).T.tobytes(), row[a:b].tobytes(), learn.tobytes())))
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([k for k, _ in blocks], pa.int32()), "block": pa.array([_packed(b) for _, b in blocks], pa.binary())}
            )

    dealt = docs.mapInArrow(deal, "part int, block binary").rdd
    return dealt.map(lambda r: (r[0], bytes(r[1]))).partitionBy(parts, int)


def _unpack(planes: bytes, uses: bytes, texts: bytes, learn: bytes) -> tuple[np.ndarray, ...]:
    """Pairs, uses, texts, and how many of the uses are in texts to learn from."""
    steps = np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").reshape(2, -1).astype(np.uint64)
    n = np.frombuffer(uses, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)
    rows = np.frombuffer(texts, np.uint16)
    learned = np.unpackbits(np.frombuffer(learn, np.uint8))[rows].astype(np.int64)
    return np.cumsum(steps[0], dtype=np.uint64) << np.uint64(32) | steps[1], n, rows, np.add.reduceat(learned, np.cumsum(n) - n)


def _count_pairs(blocks: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct pairs to learn from, sorted, and their counts."""
    found = [(pairs[c > 0], c[c > 0]) for pairs, _, _, c in (_unpack(*b[1:]) for b in blocks if len(b) > 2)]
    if not found:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    pairs, which = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
    return pairs, np.bincount(which, np.concatenate([c for _, c in found]), len(pairs)).astype(np.int64)


def _survey_pairs(dealt: RDD, words: _Words, parts: int) -> np.ndarray:
    """How many pairs occur once to four times. Writes for each word how many different
    words follow it once, twice and more often, and how many precede it."""
    width = words.size // parts + 1

    def survey(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
        pairs, c = _count_pairs([_unpacked(b) for _, b in rows])
        yield 0, _packed((None, np.bincount(np.minimum(c, 5), minlength=6)[1:5]))
        first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
        keys, n = np.unique(np.concatenate([first * 4 + np.minimum(c, 3) - 1, second * 4 + 3]), return_counts=True)
        bounds = np.searchsorted(keys, np.arange(parts + 1) * width * 4)
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if a < b:
                steps = np.diff(keys[a:b], prepend=k * width * 4)
                yield k, _packed((steps.astype(np.uint32), n[a:b].astype(np.uint32)))

    def total(k: int, rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        often, sums = np.zeros(4, np.int64), np.zeros(4 * max(0, min(width, words_size - k * width)), np.int64)
        for steps, n in (_unpacked(b) for _, b in rows):
            if steps is None:
                often += n
            else:
                sums[np.cumsum(steps, dtype=np.int64)] += n
        yield often, sums

    words_size, often = words.size, np.zeros(4, np.int64)
    for some, sums in dealt.mapPartitions(survey).partitionBy(parts, int).mapPartitionsWithIndex(total).toLocalIterator():
        often += some
        words.write([{"around": sums}])
    return often


def _weigh_words(words: _Words, often: np.ndarray) -> None:
    """Share for each word the weight it leaves to shorter contexts (``backoff``), its
    chance without context (``chance``), and log10 of that with its spelling (``spelled_chance``)."""
    around, count, spelled = words.read("around", "<i8").reshape(-1, 4), words.read("count", "<i8"), words.read("spelled", "<f4")
    slices = [slice(i, i + 1_000_000) for i in range(0, words.size, 1_000_000)]
    cut = _discounts(sum(np.bincount(np.minimum(around[s, 3], 5), minlength=6)[1:5] for s in slices))
    total = sum(int(around[s, 3].sum()) for s in slices)
    freed = sum(float(cut[np.minimum(around[s, 3], 3)].sum()) for s in slices)
    covered = sum(float((10.0 ** spelled[s].astype(float))[count[s] > 0].sum()) for s in slices)
    # What the discounts free is shared out by spelling, among seen words and all unseen ones.
    share, unseen = freed / total if total else 1.0, max(1.0 - covered, 1e-9)
    discount = _discounts(often)[1:]
    for s in slices:
        n, c = around[s, 3], count[s]
        seen = (n - cut[np.minimum(n, 3)]) / max(total, 1) + share * 10.0 ** spelled[s].astype(float)
        words.write(
            [
                {
                    "backoff": np.where(c > 0, around[s, :3] @ discount / np.maximum(c, 1), 1.0).astype("<f4"),
                    "chance": np.maximum(np.where(c > 0, seen, share * unseen), 1e-37).astype("<f4"),
                    "spelled_chance": np.log10(np.maximum(seen, 1e-300)).astype("<f4"),
                }
            ]
        )
    words.share("backoff", "chance", "spelled_chance")


def score_texts(docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``; ``n_tokens``; ``n_known`` (tokens seen in
    training); ``train_tokens``; and log10 of the text's probability by three
    models: ``base_score`` (add-one counts of words), ``score`` (Kneser-Ney on word
    pairs, where all unseen words are one symbol, as in the base) and
    ``spelled_score`` (the same, where an unseen word also costs its spelling, which
    tells noise apart).

    ``train`` is true for the rows to learn from; null counts as false. A to Z
    are lower-cased; words are runs without ASCII white space, and each text has
    one end, a token too. A null or empty text is its end alone. Rows with one
    id count as one document with several ends. Without any training row, every
    word is unseen and all of its probability goes to that one symbol. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_dir(spark)
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("learn")
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    vocabulary = word_counts(rows).checkpoint()
    learned = vocabulary.where("c > 0")
    tokens, distinct = learned.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count(F.lit(1))).first()
    spelling = f"spelling-{uuid.uuid4().hex}"
    model = fit_spelling(learned.select("word", F.lit(1).cast("long").alias("c")))
    _share(spark, model.save(Path(tempfile.mkdtemp(prefix="model-")), spelling))
    words = _number_words(spark, vocabulary, spelling)
    name, parts = words.name, int(spark.conf.get("spark.sql.shuffle.partitions"))
    totals = "n_tokens long, n_known long, base_score double, score double, spelled_score double"
    if not words.size:
        return spark.createDataFrame([], f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double, spelled_score double")
    dealt = _deal_pairs(rows, name, tokens + distinct + 1, parts)
    often = _survey_pairs(dealt, words, parts)
    _weigh_words(words, often)
    discounts = _discounts(often)

    def score(blocks: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
        count, backoff = _column(f"{name}.count", "<i8"), _column(f"{name}.backoff", "<f4")
        chance, spelled = _column(f"{name}.chance", "<f4"), _column(f"{name}.spelled_chance", "<f4")
        held = [_unpacked(b) for _, b in blocks]
        known, counts = _count_pairs(held)
        for block in held:
            if len(block) == 2:
                yield block[0], _packed(block[1])
                continue
            pairs, uses, texts, _ = _unpack(*block[1:])
            first, second = (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.int64)
            seen, at = _find(known, pairs)
            c = np.zeros(len(pairs), np.int64)
            c[seen] = counts[at[seen]]
            p = (c - discounts[np.minimum(c, 3)]) / np.maximum(count[first], 1) + backoff[first].astype(float) * chance[second]
            plain = np.log10(np.maximum(p, 1e-300))
            # An unseen word is in no known pair: only its own chance differs.
            spelt = np.where(count[second] > 0, plain, np.log10(np.maximum(backoff[first], 1e-300)) + spelled[second])
            sums = [np.bincount(texts, np.repeat(x, uses)) for x in (plain, spelt - plain)]
            yield block[0], _packed(np.stack(sums).astype("<f4"))

    def gather(rows: Iterator[tuple[int, bytes]]) -> Iterator[tuple[int, bytes]]:
        sums: dict[int, np.ndarray] = {}
        ids: dict[int, bytes] = {}
        for batch, data in rows:
            value = _unpacked(data)
            if isinstance(value, bytes):
                ids[batch] = value
            else:
                sums.setdefault(batch, np.zeros((2, BATCH_ROWS)))[:, : value.shape[1]] += value
        for batch, value in ids.items():
            plain, more = sums[batch]
            yield bytearray(value), bytearray(np.stack([plain, plain + more]).tobytes())

    def unfold(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, sums in zip(batch["ids"], batch["sums"]):
                table = pa.ipc.open_stream(ids.as_buffer()).read_all()
                plain, spelt = np.frombuffer(sums.as_buffer()).reshape(2, -1)[:, : len(table)]
                yield from table.append_column("score", [plain]).append_column("spelled_score", [spelt]).combine_chunks().to_batches()

    gathered = spark.createDataFrame(dealt.mapPartitions(score).partitionBy(parts, int).mapPartitions(gather), "ids binary, sums binary")
    return (
        gathered.mapInArrow(unfold, f"doc_id {kind}, {totals}")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            F.sum("score").alias("score"),
            F.sum("spelled_score").alias("spelled_score"),
        )
    )
