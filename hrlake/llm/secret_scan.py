"""Secrets in texts: known formats, and strings that are new to a compressor.

Three patterns find assigned credentials, access keys and long hex strings.
Beyond those, any long string beside a sensitive word is a candidate. A
zstandard compressor, primed with common identifiers, compresses the text
around the candidate with and without it. Identifiers, paths and repeated
names cost few more bytes; random material can't be compressed, so a candidate
that costs nearly as much as random text of its alphabet and length is reported.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hrlake.llm.text import ship_package

FORMATS = ("assign", "access", "hex")
KINDS = (*FORMATS, "novel")
ASSIGN = re.compile(
    r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Words beside which a random string is likely to be a credential.
SENSITIVE = re.compile(
    r"password|passwd|passphrase|pwd|secret|token|api.?key|private.?key|access.?key|credential|bearer|authorization|signature|salt",
    re.IGNORECASE | re.ASCII,
)
#: What each match of ``ASSIGN`` and ``SENSITIVE`` holds, in lower case; a quick test.
STEMS = ("pass", "pwd", "secret", "token", "api", "key", "credential", "bearer", "authorization", "signature", "salt")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
LETTER = re.compile(r"[A-Za-z]")  # a number alone is no credential
WORDLIKE = 0.78  # share of common letter pairs from which letters alone are words
CONTEXT = 80  # characters before and after a candidate
NOVELTY = 0.7  # marginal compressed bytes, as a share of those of random text
#: Alphabets that keys are written in, each with the test of a string over it.
_LOWER, _UPPER, _DIGITS = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"
ALPHABETS = tuple(
    (letters, re.compile(f"[{re.escape(letters)}]+"))
    for letters in (
        _DIGITS + "abcdef", _DIGITS + "ABCDEF", _LOWER, _UPPER, _LOWER + _DIGITS, _UPPER + _DIGITS, _LOWER + _UPPER,
        _LOWER + _UPPER + _DIGITS, _LOWER + _UPPER + _DIGITS + "+/_=~-",
    )
)
#: Identifiers and words common in source code and configuration.
IDENTIFIERS = (
    "access_key account address algorithm api_key application argument array assert async auth authorization await "
    "base64 bearer boolean bucket buffer button bytes cache callback certificate channel charset class client cluster "
    "column command config configuration connection const constructor container content context controller cookie "
    "counter create credential database dataset datetime debug default delete description directory document domain "
    "element email enable encode encoding endpoint environment error event example exception execute export expression "
    "extends false field file filename filter finally float folder format function generate getElementById getInstance "
    "group handler header hostname identifier implements import include index initialize input instance integer "
    "interface internal iterator javascript json key keyword label language length library license listener localhost "
    "location logger manager mapping master message metadata method module namespace network node null number object "
    "operator option order output override package parameter parent parser password path pattern payload permission "
    "platform plugin pointer position prefix primary private process production project property protected protocol "
    "provider proxy public python query queue random reader receive record reference region register release remote "
    "render repository request require resource response result return role router runtime sample schema scope search "
    "secret section select sender sequence server service session setting signature size source static status storage "
    "stream string struct subject subscription suffix switch system table target template temporary thread threshold "
    "timeout timestamp title token transaction transform trigger true type undefined undefined update upload url user "
    "username utf-8 validate value variable vector version virtual void warning widget window worker workspace writer"
)


@lru_cache(maxsize=4)
def _compressed(identifiers: str) -> Callable[[str], int]:
    import zstandard

    primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compress = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False).compress
    return lambda text: len(compress(text.encode("utf-8", "surrogatepass")))


def novelty(text: str, start: int, end: int, identifiers: str = IDENTIFIERS) -> float:
    """Bytes that ``text[start:end]`` adds to its compressed surroundings, for each character."""
    size = _compressed(identifiers)
    before, after = text[max(0, start - CONTEXT) : start], text[end : end + CONTEXT]
    return (size(before + after + text[start:end]) - size(before + after)) / (end - start)


@lru_cache(maxsize=4096)
def _random_novelty(letters: str, length: int, identifiers: str) -> float:
    """What ``novelty`` gives for random text of this length, written in ``letters``."""
    text = "".join(random.Random(length).choices(letters, k=length))
    return novelty(text, 0, length, identifiers)


def is_novel(text: str, start: int, end: int, identifiers: str = IDENTIFIERS) -> bool:
    """Whether ``text[start:end]`` is about as new to the compressor as random text.

    A compressor shortens long random text too, if it uses few different
    letters, so the cost alone says little.
    """
    letters = next(letters for letters, over in ALPHABETS if over.fullmatch(text, start, end))
    length = min(end - start, 4096)  # beyond, the cost of a character stays the same
    return novelty(text, start, end, identifiers) >= NOVELTY * _random_novelty(letters, length, identifiers)


@lru_cache(maxsize=4)
def _letter_pairs(identifiers: str) -> frozenset[str]:
    return frozenset(a + b for a, b in zip(identifiers.lower(), identifiers[1:].lower()) if (a + b).isalpha())


def _is_words(text: str, identifiers: str) -> bool:
    """Whether letters without a digit or sign are words: a compressor can't tell a long rare word from a random one."""
    pairs, lower = _letter_pairs(identifiers), text.lower()
    return text.isalpha() and sum(a + b in pairs for a, b in zip(lower, lower[1:])) >= WORDLIKE * (len(text) - 1)


def find_secrets(text: str | None, identifiers: str = IDENTIFIERS) -> list[tuple[str, int, int]]:
    """Spans ``(kind, start, end)`` by start, then kind in the order of ``KINDS``.

    Offsets count code points, ends are exclusive. An ``assign`` span reaches
    from the name to the end of a value of 8 characters or more. ``novel`` spans
    lie beside a sensitive word; no other span covers half of one. A null text has none.
    """
    if not text:
        return []
    lower = text.lower()
    sensitive = any(stem in lower for stem in STEMS)
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if sensitive else []
    spans += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    reach, starts = 0, [start for start, _ in known]
    reaches = [reach := max(reach, end) for _, end in known]
    words = [word.span() for word in SENSITIVE.finditer(text)] if sensitive else []
    ends = [end for _, end in words]
    for m in CANDIDATE.finditer(text) if words else ():
        near = bisect_left(ends, m.start() - CONTEXT)  # the first word that isn't too far before
        if near == len(words) or words[near][0] > m.end() + CONTEXT:
            continue
        beside = known[bisect_right(reaches, m.start()) : bisect_left(starts, m.end())]
        if any(2 * (min(end, m.end()) - max(start, m.start())) >= len(m[0]) for start, end in beside):
            continue
        if not LETTER.search(m[0]) or _is_words(re.sub(r"[/_=~+-]", "", m[0]), identifiers):
            continue
        if is_novel(text, *m.span(), identifiers):
            spans.append(("novel", *m.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column | str, identifiers: str = IDENTIFIERS) -> Column:
    """The secrets of whole texts, as an array of ``kind, start, end``."""
    ship_package()

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(
                lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find_secrets(t, identifiers)]
            )

    return spans(text)
