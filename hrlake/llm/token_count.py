"""Token counts of texts by byte-pair merging, without building the tokens.

The vocabulary of a SentencePiece BPE model gives each mergeable piece a rank.
A word starts as a linked list of characters; a heap yields the pair with the
lowest rank, leftmost first, until none is left. The number of tokens is the
number of symbols at the start minus the merges. Pieces never reach past the
start of a word, so every word is counted once and remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hrlake.llm.text import ship_package

SPACE = "▁"  # stands for a space in the pieces
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 40


class PieceCounter(dict):
    """Token counts by word; a missing word is counted when first asked for.

    The memory is emptied when it holds ``REMEMBERED_WORDS`` words, which
    affects speed alone.
    """

    def __init__(self, ranks: dict[str, float], joined: str = "") -> None:
        """``ranks``: the rank of every piece. A character that is no piece counts
        as its UTF-8 bytes. ``joined``: characters besides spaces at which no
        piece reaches on, so that words can be cut there."""
        super().__init__()
        self.ranks = ranks
        cut = re.escape(joined)
        self.words = re.compile(f"{SPACE}*[^{SPACE}{cut}]+|{SPACE}+" + (f"|[{cut}]" if cut else "")).findall

    @classmethod
    def of_model(cls, path: str) -> PieceCounter:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(model.get_piece_size())
        plain = [i for i in pieces if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        ranks = {model.id_to_piece(i): -model.get_score(i) for i in plain}
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in ranks):
            raise ValueError("pieces of this model reach past the start of a word")
        inside = {c for piece in ranks if len(piece) > 1 for c in piece}
        return cls(ranks, "".join(c for c in "\n\t\r" if c not in inside))

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not text:
            return 0
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return sum(map(self.__getitem__, self.words(SPACE + text.replace(" ", SPACE))))

    def __missing__(self, word: str) -> int:
        n = self.merged(word)
        if len(word) <= LONGEST_REMEMBERED:
            self[word] = n
        return n

    def merged(self, word: str) -> int:
        ranks, end = self.ranks, len(word)
        symbols: list[str | None] = list(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(ranks[pair], i, pair) for i in range(end - 1) if (pair := word[i : i + 2]) in ranks]
        heapq.heapify(heap)
        merges = 0
        while heap:
            _, i, pair = heapq.heappop(heap)
            j = after[i]
            if symbols[i] is None or j == end or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged meanwhile
            symbols[i], symbols[j] = pair, None
            merges += 1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                if (longer := pair + symbols[k]) in ranks:
                    heapq.heappush(heap, (ranks[longer], i, longer))
            if (h := before[i]) >= 0 and (longer := symbols[h] + pair) in ranks:
                heapq.heappush(heap, (ranks[longer], h, longer))
        start = sum(1 if c in ranks else len(c.encode()) for c in word)
        return start - merges


@lru_cache(maxsize=2)
def counter(model_path: str) -> PieceCounter:
    """The counter of a model, made once by each worker process."""
    return PieceCounter.of_model(model_path)


def token_counter(model_path: str) -> Callable[[Column | str], Column]:
    """A column function giving the number of tokens of whole texts, null as empty.

    ``model_path``: a SentencePiece BPE model, at the same path on every worker.
    No begin, end or other special tokens are added, and their names inside a
    text are ordinary text.
    """
    ship_package()

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = counter(model_path).count
        for text in texts:
            yield text.fillna("").map(tokens).astype("int64")

    return count
