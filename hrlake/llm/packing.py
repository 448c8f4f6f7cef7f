"""Packing: documents become training sequences of a fixed length, in order.

The documents of a task form one stream of tokens. A dynamic programme chooses
where to cut it: each cut costs nothing at the end of a document, a little at
the end of a sentence and more inside one, and each sequence costs its padding.
The cheapest predecessor of every cut comes from a monotone queue over the
window of one sequence length, so the work is linear in the number of places
to cut. The stream is cut in chunks of bounded size; the last sequence of a
chunk stays open and goes on in the next one.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.llm.text import ship_package

#: How byte-level BPE of this family splits a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same for texts without two spaces in a row; it runs in half the time.
WORDS_SINGLE_SPACED = WORDS.replace(r"|\s+(?!\S)", "")
two_spaces = re.compile(r"\s\s").search
#: What the patterns take for white space. Of a run this long they run out of stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
END_OF_TEXT = "<|endoftext|>"
SENTENCE_ENDS = (b".", b"!", b"?", b"\n", b".\n", b"!\n", b"?\n", "。".encode())
SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


@dataclass(frozen=True)
class Costs:
    """What a cut or a sequence costs, in tokens of padding."""

    sequence: int = 8  # so that short sequences don't multiply
    sentence: int = 4
    inside: int = 24
    #: Longest stretch, in tokens, without a place to cut.
    stretch: int = 64


@lru_cache(maxsize=2)
def _encoder(ranks_path: str) -> tuple[Callable[[str], np.ndarray], np.ndarray]:
    """The encoder of a rank file, and for each id whether it ends a sentence."""
    import tiktoken

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {END_OF_TEXT: max(ranks.values()) + 1}
    ends = np.zeros(len(ranks) + 2, bool)
    ends[[rank for token, rank in ranks.items() if token.strip(b" ") in SENTENCE_ENDS]] = True
    single, any_spaced, spaces = (
        tiktoken.Encoding("bytes", pat_str=words, mergeable_ranks=ranks, special_tokens=special)
        for words in (WORDS_SINGLE_SPACED, WORDS, r"\s+")
    )

    def encode(text: str) -> np.ndarray:
        if not two_spaces(text):
            return single.encode_to_numpy(text, allowed_special="all")
        parts, done = [], 0
        for run in LONG_SPACE.finditer(text):
            # The run is one word, without its last character if another word follows.
            end = run.end() - (run.end() < len(text))
            parts += [any_spaced.encode_to_numpy(text[done : run.start()], allowed_special="all"), spaces.encode_to_numpy(text[run.start() : end])]
            done = end
        return np.concatenate([*parts, any_spaced.encode_to_numpy(text[done:], allowed_special="all")])

    return encode, ends


def padding(length: int, full: int) -> int:
    """Padding of a sequence: up to ``full``, but none at a power of two."""
    return 0 if length & (length - 1) == 0 else full - length


def best_cuts(places: np.ndarray, prices: np.ndarray, full: int, costs: Costs = Costs()) -> list[int]:
    """The indices of ``places`` at which the cheapest sequences end.

    ``places``: ascending offsets at which the stream may be cut, from its start
    to its end, never more than ``full`` apart; ``prices``: the cost of each cut.
    """
    n = len(places)
    at, price = places.tolist(), prices.tolist()
    # Predecessors at the distance of a power of two, which need no padding.
    even: dict[int, list[int]] = {}
    size = full if full & (full - 1) == 0 else 1 << (full.bit_length() - 1)
    while size:
        before = np.searchsorted(places, places - size)
        for i in np.flatnonzero((places >= size + at[0]) & (places[before] == places - size)).tolist():
            even.setdefault(i, []).append(int(before[i]))
        size >>= 1
    best, previous = [0] * n, [0] * n
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])  # ascending in best + place
    for i in range(1, n):
        here = at[i]
        while at[queue[0][1]] < here - full:
            queue.popleft()
        low, j = queue[0]
        low += full - here
        for k in even.get(i, ()):
            if best[k] < low:
                low, j = best[k], k
        best[i], previous[i] = low + price[i] + costs.sequence, j
        key = best[i] + here
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    cuts, i = [], n - 1
    while i:
        cuts.append(i)
        i = previous[i]
    return cuts[::-1]


def _places(ids: np.ndarray, doc_ends: np.ndarray, ends: np.ndarray, costs: Costs) -> tuple[np.ndarray, np.ndarray]:
    """Where the stream ``ids`` may be cut, and at what price."""
    price = np.full(len(ids) + 1, -1, np.int32)
    price[1:][ends[ids]] = costs.sentence
    price[doc_ends] = 0
    price[0] = price[-1] = 0
    places = np.flatnonzero(price >= 0)
    gaps = np.diff(places)
    for k in np.flatnonzero(gaps > costs.stretch).tolist():
        price[places[k] + costs.stretch : places[k + 1] : costs.stretch] = costs.inside
    places = np.flatnonzero(price >= 0)
    return places, price[places]


class _Packer:
    """Cuts a stream of documents, held as ids and the rows they come from."""

    def __init__(self, ends: np.ndarray, full: int, costs: Costs, first_sequence: int) -> None:
        self.ends, self.full, self.costs, self.sequence = ends, full, costs, first_sequence
        self.open: list[tuple[object, int, int, np.ndarray]] = []  # id, start, tokens of the document, ids

    def add(self, doc_id: object, ids: np.ndarray) -> None:
        self.open.append((doc_id, 0, len(ids), ids))

    def cut(self, last: bool) -> pd.DataFrame:
        """The pieces of all sequences but the last, which stays open unless ``last``."""
        if not self.open:
            return pd.DataFrame(columns=[c.split()[0] for c in SCHEMA.split(", ")])
        stream = np.concatenate([ids for *_, ids in self.open])
        bounds = np.cumsum([0] + [len(ids) for *_, ids in self.open])
        places, prices = _places(stream, bounds, self.ends, self.costs)
        cuts = places[best_cuts(places, prices, self.full, self.costs)]
        if not last:
            cuts = cuts[:-1]
        done = int(cuts[-1]) if len(cuts) else 0
        starts = np.union1d(bounds, np.concatenate([[0], cuts]))
        starts = starts[starts < done]
        stops = np.append(starts[1:], done)
        doc = np.searchsorted(bounds, starts, side="right") - 1
        sequence = np.searchsorted(cuts, starts, side="right")
        sequence_start = np.concatenate([[0], cuts])[sequence]
        data = memoryview(stream.astype("<u4", copy=False)).cast("B")
        rows = pd.DataFrame(
            {
                "doc_id": pd.Series([self.open[d][0] for d in doc.tolist()], dtype="object"),
                "start": starts - bounds[doc] + np.array([o[1] for o in self.open], np.int64)[doc],
                "length": stops - starts,
                "ids_crc32": [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(starts.tolist(), stops.tolist())],
                "doc_tokens": np.array([o[2] for o in self.open], np.int64)[doc],
                "sequence_id": sequence + self.sequence,
                "offset": starts - sequence_start,
            }
        )
        self.sequence += len(cuts)
        rest = []
        for (doc_id, start, tokens, ids), a, b in zip(self.open, bounds[:-1].tolist(), bounds[1:].tolist()):
            if b > done:
                skip = max(0, done - a)
                rest.append((doc_id, start + skip, tokens, ids[skip:]))
        self.open = rest
        return rows


def pack_documents(
    docs: DataFrame,
    ranks_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    full: int = 1024,
    end_id: int = 0,
    costs: Costs = Costs(),
    chunk_tokens: int = 500_000,
) -> DataFrame:
    """One row per piece: ``doc_id``; ``start`` and ``length`` of the piece in its
    document; ``ids_crc32`` of its ids as little-endian 32-bit integers;
    ``doc_tokens``; ``sequence_id``; and ``offset`` in that sequence.

    A document is the ids of its text, then ``end_id``; a null or empty text is
    ``end_id`` alone. Each id lies in exactly one piece, and the pieces of a
    sequence follow each other without a gap. Documents keep the order in which
    a task reads them, and every task fills its own sequences, so a sequence
    never needs rows of two tasks. Repeated rows are packed as often as they
    occur; a null id stays null. ``ranks_path``: a byte-level BPE rank file, at
    the same path on every worker. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, ends = _encoder(ranks_path)
        task = TaskContext.get()
        packer = _Packer(ends, full, costs, (task.partitionId() if task else 0) << 33)
        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encode(text or ""), end_id)
                packer.add(doc_id, ids.astype("<u4", copy=False))
                waiting += len(ids)
                if waiting >= chunk_tokens:
                    yield packer.cut(last=False)
                    waiting = 0
        yield packer.cut(last=True)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    # As text, ids stay whole numbers in pandas even where some are null.
    rows = rows.withColumn("doc_id", F.col("doc_id").cast("string"))
    return rows.mapInPandas(pack, SCHEMA.replace("doc_id long", "doc_id string")).withColumn(
        "doc_id", F.col("doc_id").cast("long")
    )
