"""Personal data in texts, disguised or not, with its place in the source.

Four detectors find e-mail addresses, IP addresses, payment cards and phone
numbers as written. People also hide them: letters of other alphabets that
look like Latin ones, digits spelled as words, "name at host dot com". Small
transducers undo these disguises and note for every character of the result
which source characters it stands for. The detectors run again on the result,
and what they find is mapped back to the source.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hrlake.llm.text import ship_package

KINDS = ("email", "ip", "card", "phone")
LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match always starts a run of digits; saying so keeps long runs cheap.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")

#: Letters and signs that look like ASCII ones.
LOOKALIKES = {
    **dict(zip("АВЕКМНОРСТХаеорсухіјѕԁԛԝ", "ABEKMHOPCTXaeopcyxijsdqw")),  # Cyrillic
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧονα", "ABEZHIKMNOPTYXova")),  # Greek
    **{chr(0xFF01 + i): chr(0x21 + i) for i in range(94)},  # full-width forms
    "․": ".", "。": ".", "﹒": ".", "﹫": "@", "‐": "-", "‑": "-", "–": "-",
}
DIGITS = dict(zip("zero oh one two three four five six seven eight nine".split(), "00123456789"))
_LOOKALIKE = re.compile("[" + re.escape("".join(LOOKALIKES)) + "]")
_SPELLED = re.compile(
    rf"(?<![a-z0-9])(?:{'|'.join(DIGITS)})(?:[\x20-]{{1,2}}(?:{'|'.join(DIGITS)}|[0-9]))+(?![a-z])",
    re.IGNORECASE | re.ASCII,
)
_DIGIT_WORD = re.compile("|".join(DIGITS) + r"|[0-9]|[\x20-]+", re.IGNORECASE | re.ASCII)
_PLUS = re.compile(r"(?:\+|\bplus)\x20?\Z", re.IGNORECASE)
_AT = r"\x20?[\[({<]\x20?at\x20?[\])}>]\x20?|\x20at\x20|\x20@\x20"
_DOT = r"\x20?[\[({<]\x20?(?:dot|\.)\x20?[\])}>]\x20?|\x20dot\x20"
_DISGUISED = re.compile(
    rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9_%+-]{{1,64}}(?:(?:{_DOT}|\.)[A-Za-z0-9_%+-]{{1,64}}){{0,4}}(?:{_AT}|@)"
    rf"[A-Za-z0-9-]{{1,63}}(?:(?:{_DOT}|\.)[A-Za-z0-9-]{{2,63}}){{0,4}}(?:{_DOT}|\.)[A-Za-z]{{2,63}}(?![A-Za-z0-9])",
    re.IGNORECASE | re.ASCII,
)
_AT_OR_DOT = re.compile(f"(?P<at>{_AT})|(?P<dot>{_DOT})", re.IGNORECASE | re.ASCII)
#: Four numbers of an IP address with at least one disguised dot between them.
_DISGUISED_IP = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:(?:{_DOT}|\.)[0-9]{{1,3}}){{3}}(?![0-9])", re.IGNORECASE | re.ASCII)
#: What precedes "at" in prose about a site, as in "look at example.com", where no name is meant.
_PROSE = re.compile(
    r"(?:look(?:s|ed|ing)?|available|found|hosted|located|published|posted|us|it|is|are|here|or|and|see|read)\x20at\x20[^\x20]+\Z",
    re.IGNORECASE | re.ASCII,
)

Span = tuple[str, int, int]
#: A span, and whether it was found under a disguise.
Found = tuple[str, int, int, bool]


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses; looking outwards from each @ keeps long words cheap."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < at and (host := HOST.match(text, at + 1)):
            yield "email", start, host.end()
            free = host.end()
        else:
            free = max(free, at)
        at = text.find("@", max(free, at + 1))


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def detect(text: str) -> list[Span]:
    """Identifiers as written, by kind as in ``KINDS`` and then by start."""
    spans = list(_emails(text)) if "@" in text else []
    for m in IP.finditer(text):
        parts = [part.lstrip("0") for part in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and _luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return spans


class _Tape:
    """A text under rewriting, with the source span of each of its characters."""

    def __init__(self, text: str) -> None:
        self.text, self.changed = text, False
        self.starts = self.ends = np.zeros(0, np.int64)  # made when lengths first change

    def replace(self, edits: list[tuple[int, int, str]]) -> None:
        """Put each text in place of ``start:end``; a new character stands for all of these."""
        if not edits:
            return
        if not self.changed:
            self.starts = np.arange(len(self.text))
            self.ends, self.changed = self.starts + 1, True
        parts, starts, ends, done = [], [], [], 0
        for a, b, new in edits:
            parts += [self.text[done:a], new]
            starts += [self.starts[done:a], np.full(len(new), self.starts[a])]
            ends += [self.ends[done:a], np.full(len(new), self.ends[b - 1])]
            done = b
        self.text = "".join([*parts, self.text[done:]])
        self.starts = np.concatenate([*starts, self.starts[done:]])
        self.ends = np.concatenate([*ends, self.ends[done:]])

    def source(self, start: int, end: int) -> tuple[int, int]:
        return (int(self.starts[start]), int(self.ends[end - 1])) if self.changed else (start, end)


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    edits = []
    for run in _SPELLED.finditer(text):
        if plus := _PLUS.search(text, max(0, run.start() - 6), run.start()):
            edits.append((*plus.span(), "+"))
        for m in _DIGIT_WORD.finditer(text, *run.span()):
            word = m[0].lower()
            edits.append((*m.span(), DIGITS.get(word, word if word.isdigit() else "")))
    return edits


def _at_and_dot(text: str) -> list[tuple[int, int, str]]:
    found = [m.span() for m in _DISGUISED.finditer(text) if not _PROSE.match(m[0])]
    taken = 0
    edits = []
    for start, end in sorted(found + [m.span() for m in _DISGUISED_IP.finditer(text)]):
        for m in _AT_OR_DOT.finditer(text, max(start, taken), end):
            edits.append((*m.span(), "@" if m["at"] else "."))
            taken = m.end()
    return edits


def find_personal_data(text: str | None) -> list[Found]:
    """Spans ``(kind, start, end, disguised)`` by kind as in ``KINDS``, then start.

    Offsets count code points of the source, ends are exclusive. Everything
    that ``detect`` finds as written is there; disguised identifiers come on
    top where they overlap none of it. A null or empty text has none.
    """
    if not text:
        return []
    spans: list[Found] = [(*span, False) for span in detect(text)]
    tape = _Tape(text if text.isascii() else _LOOKALIKE.sub(lambda m: LOOKALIKES[m[0]], text))
    tape.replace(_spelled_digits(tape.text))
    tape.replace(_at_and_dot(tape.text))
    if tape.text != text:
        taken = np.zeros(len(text), bool)
        for _, a, b, _ in spans:
            taken[a:b] = True
        for kind, a, b in detect(tape.text):
            a, b = tape.source(a, b)
            if not taken[a:b].any():
                spans.append((kind, a, b, True))
                taken[a:b] = True
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data_spans(text: Column | str) -> Column:
    """The personal data of whole texts, as an array of ``kind, start, end, disguised``."""
    ship_package()

    @F.pandas_udf("array<struct<kind: string, start: long, end: long, disguised: boolean>>")
    def spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield batch.map(lambda t: [dict(zip(("kind", "start", "end", "disguised"), s)) for s in find_personal_data(t)])

    return spans(text)
