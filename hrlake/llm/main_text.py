"""The article of a web page, without the template around it.

Template is found by differencing. Pages are sorted by their URL, so that each
lies beside those whose path is most like its own on the same host. Its lines are
aligned with those of the nearest one by their longest common subsequence; what
both pages share is template and goes. The markup then has its say: menus, forms,
scripts and the like never hold article text, and what a page declares to be an
article goes or stays as a whole, so a story that quotes another loses nothing.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from urllib.parse import urlsplit

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.llm.text import ship_package
from hrlake.operators.joins import bounded_broadcast
from hrlake.operators.numbering import dense_number
from hrlake.session import fresh_location

#: Elements whose content is read as plain characters up to their end tag.
RAW = frozenset("script style textarea title xmp iframe noembed noframes noscript".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements inside a line of text; all others start a line of their own.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark meter q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
#: Elements that a following one of the same name ends.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
NO_ARTICLE = frozenset(
    "aside audio button canvas datalist dialog fieldset footer form head menu nav object search select svg template video".split()
)
#: Names that sites give to parts outside the article, as one word of a class, id or role.
OUTSIDE = frozenset(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent contentinfo "
    "cookie cookies disqus footer gdpr masthead menu nav navbar navigation newsletter notice notices pagination popup promo "
    "promoted promotion related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_TAG = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)((?:[^\"'>]|\"[^\"]*\"|'[^']*')*+)>")
_NAMES = re.compile(r"(?:^|\s)(class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
#: Class names that say what a page has or lacks, not what an element is.
_ABOUT = re.compile(r"(?:has|with|without|no|is)[-_]")
ARTICLE, MAIN, OPEN = 2, 1, 0
#: A page that shares more of its lines than this is a copy, not a page of the same template.
COPY = 0.8
BLOCK = 4096  # neighbours by URL that one task compares


def _role(name: str, attributes: str, inside: int) -> int | None:
    """What an element says about its text: a level, or None for no article text."""
    names = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in _NAMES.finditer(attributes)} if attributes else {}
    called = [c for c in f"{names.get('class', '')} {names.get('id', '')} {names.get('role', '')}".split() if not _ABOUT.match(c)]
    words = {w for c in called for w in re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", "-", c).lower())}
    if name in NO_ARTICLE or (name == "header" and not inside):
        return None
    if name not in ("html", "body", "main") and words & OUTSIDE:
        return None
    if name == "article" or names.get("itemprop", "").lower() == "articlebody":
        return ARTICLE
    return max(inside, MAIN if name == "main" or "main" in names.get("role", "").lower().split() else OPEN)


def text_lines(html: str) -> list[tuple[int, int, str]]:
    """The lines of text that the markup doesn't rule out, each with its level:
    ``ARTICLE``, ``MAIN`` or ``OPEN``, as the page calls the part that holds it,
    and the number of declared articles up to there.

    Character references are decoded and white space inside a line is one space.
    """
    lines: list[tuple[int, int, str]] = []
    articles = 0
    line: list[str] = []
    stack: list[tuple[str, int | None]] = []
    held = Counter[str]()
    level: int | None = OPEN

    def end_line() -> None:
        if text := " ".join("".join(line).split()):
            lines.append((level or OPEN, articles, text))
        line.clear()

    at, size = 0, len(html)
    while at < size:
        tag = html.find("<", at)
        if level is not None:
            line.append(unescape(html[at : tag if tag >= 0 else size]))
        if tag < 0:
            break
        if html.startswith("<!--", tag):
            end = html.find("-->", tag + 4)
            at = end + 3 if end >= 0 else size
            continue
        m = _TAG.match(html, tag)
        if not m:
            following = html[tag + 1 : tag + 2]
            if not (following.isalpha() or following in ("/", "!", "?")):
                at = tag + 1  # a plain "<"
                if level is not None:
                    line.append("<")
                continue
            end = html.find(">", tag)
            at = end + 1 if end >= 0 else size
            continue
        at, name = m.end(), m[2].lower()
        if name in RAW and not m[1]:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else size
            continue
        if name in INLINE:
            if name == "br" and level is not None:
                line.append(" ")
            continue
        end_line()
        if m[1]:
            if held[name]:
                while stack:
                    last, level = stack.pop()
                    held[last] -= 1
                    if last == name:
                        break
            continue
        if name in VOID or m[3].endswith("/"):
            continue
        if stack and (stack[-1][0] == name in SELF_ENDING or stack[-1][0] == "p"):
            last, level = stack.pop()
            held[last] -= 1
        stack.append((name, level))
        held[name] += 1
        if level is not None:
            outside, level = level, _role(name, m[3], level)
            articles += level == ARTICLE != outside
    end_line()
    return lines


def _steps(a: np.ndarray, b: np.ndarray) -> Iterator[int]:
    """For each start of ``a``, a bit for each element of ``b``: clear where the longest
    common subsequence grows by that element."""
    where: dict[int, int] = {}
    for j, line in enumerate(b.tolist()):
        where[line] = where.get(line, 0) | 1 << j
    every = (1 << len(b)) - 1
    state = every
    for line in a.tolist():
        match = state & where.get(line, 0)
        state = (state + match | state - match) & every
        yield state


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` with each start of ``b``."""
    *_, state = _steps(a, b)
    bits = np.unpackbits(np.frombuffer(state.to_bytes(len(b) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(1 - bits[: len(b)].astype(np.int64))])


def common_lines(a: np.ndarray, b: np.ndarray, table: int = 1 << 28) -> np.ndarray:
    """Which elements of ``a`` belong to a longest common subsequence with ``b``.

    The table of all steps has at most ``table`` bits; longer pages are cut in two.
    """
    shared = np.zeros(len(a), bool)
    rows = np.flatnonzero(np.isin(a, b))
    b = b[np.isin(b, a)]
    if len(rows) > 1 and len(rows) * len(b) > table:
        head, tail = rows[: len(rows) // 2], rows[len(rows) // 2 :]
        cut = int((_lengths(a[head], b) + _lengths(a[tail][::-1], b[::-1])[::-1]).argmax())
        shared[head] = common_lines(a[head], b[:cut], table)
        shared[tail] = common_lines(a[tail], b[cut:], table)
        return shared
    states = [state.to_bytes(len(b) // 8 + 1, "little") for state in _steps(a[rows], b)]

    def grows(i: int, j: int) -> bool:
        return not states[i][j >> 3] >> (j & 7) & 1

    i, j = len(rows), len(b)
    while i and j:
        if not grows(i - 1, j - 1):
            j -= 1
            continue
        i -= 1
        if not i or not grows(i - 1, j - 1):
            shared[rows[i]] = True
            j -= 1
    return shared


def _nearness(path: str, other: str) -> tuple[int, int]:
    """How many steps, and then characters, two paths have in common from the start."""
    steps, alike = 0, 0
    for a, b in zip(path.split("/"), other.split("/")):
        if a != b:
            break
        steps += 1
    for a, b in zip(path, other):
        if a != b:
            break
        alike += 1
    return steps, alike


def template_lines(own: np.ndarray, path: str, neighbours: list[tuple[str, np.ndarray]]) -> np.ndarray:
    """Which lines of a page are template, by the nearest of its ``neighbours`` (path, lines).

    Copies of the page say nothing about its template and are passed over.
    """
    for _, lines in sorted(neighbours, key=lambda n: _nearness(path, n[0]), reverse=True):
        shared = common_lines(own, lines)
        if shared.sum() <= COPY * len(own):
            return shared
    return np.zeros(len(own), bool)


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """One row per page: ``page_id``, ``url``, ``text`` and ``n_chars``, its code points.

    ``text`` has one line for each block of the article. A null or empty page, or
    one without article text, gives an empty text. The lines go that the page
    shares with the nearest one by URL; a page with a null URL, or alone on its
    host, keeps all its lines. A declared article only goes if the nearest page has
    all of it, like the teaser of another story, and never if it is all there is.
    Repeated rows get the same text. Other columns are ignored.
    """
    spark = pages.sparkSession
    ship_package(spark)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url, html in zip(batch["url"], batch["html"]):
                found = text_lines(html or "")
                best = max((level for level, _, _ in found), default=OPEN)
                seen = np.array([xxhash.xxh3_64_intdigest(t.encode("utf-8", "replace")) for *_, t in found], np.uint64).view(np.int64)
                # Lines of one part go or stay together; those of part 0 are not wanted.
                parts = [0 if level != best else article if best == ARTICLE else i for i, (level, article, _) in enumerate(found, 1)]
                parts = np.array(parts, np.int32)
                try:
                    address = urlsplit(url or "")
                except ValueError:  # not a URL
                    address = urlsplit("")
                page = xxhash.xxh3_128_digest(seen.tobytes() + parts.tobytes() + (url or "").encode("utf-8", "replace"))
                out.append((address.netloc.lower() or None, address.path, [t for level, _, t in found if level == best], page, parts, seen))
            columns = pd.DataFrame(out, columns=["host", "path", "lines", "page", "parts", "seen"], index=batch.index)
            yield pd.concat([batch[["page_id", "url"]], columns], axis=1)

    location = fresh_location(spark, "pages")
    schema = "page_id string, url string, host string, path string, lines array<string>, page binary, parts array<int>, seen array<long>"
    (
        pages.select(F.col(id_col).cast("string").alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
        .mapInPandas(read, schema)
        .write.parquet(location)
    )
    known = spark.read.schema(schema).parquet(location)

    places = known.where("host is not null").select("host", "path", "url", "seen", "parts", "page").distinct()
    sorted_pages = dense_number(places, ["host", "path", "url", "seen", "page"], "place", start=0).drop("url")
    # Each block also holds the pages just before and after it.
    at = F.col("place") % BLOCK
    block = F.floor(F.col("place") / BLOCK)
    also = F.when(at == 0, block - 1).when(at == BLOCK - 1, block + 1)
    blocks = sorted_pages.withColumn("home", block).withColumn("block", F.explode(F.array_compact(F.array(block, also))))
    beside = Window.partitionBy("block").orderBy("place")
    near = F.struct("host", "path", "seen")
    pairs = (
        blocks.withColumn("before", F.lag(near).over(beside))
        .withColumn("after", F.lead(near).over(beside))
        .where("home = block")
    )

    @F.pandas_udf("array<boolean>")
    def template(host: pd.Series, path: pd.Series, seen: pd.Series, parts: pd.Series, before: pd.DataFrame, after: pd.DataFrame) -> pd.Series:
        out = []
        for i in range(len(host)):
            sides = [side.iloc[i] for side in (before, after)]
            near = [(s["path"], np.asarray(s["seen"])) for s in sides if s["host"] == host.iloc[i]]
            part = np.asarray(parts.iloc[i])
            shared = template_lines(np.asarray(seen.iloc[i])[part > 0], path.iloc[i], near)
            part = part[part > 0]
            out.append((~np.isin(part, part[~shared])).tolist())
        return pd.Series(out)

    compared = fresh_location(spark, "template")
    pairs.select("page", template("host", "path", "seen", "parts", "before", "after").alias("template")).write.parquet(compared)
    # Where few pages lose a line, the texts of all others stay where they are.
    losing = spark.read.schema("page binary, template array<boolean>").parquet(compared).where(F.exists("template", lambda gone: gone))
    left = F.filter("lines", lambda line, i: ~F.element_at("template", i + 1))
    texts = known.join(bounded_broadcast(losing), "page", "left").select(
        "page_id", "url", F.when(F.col("template").isNull(), F.col("lines")).otherwise(left).alias("lines")
    )
    return texts.select(
        F.col("page_id").cast(pages.schema[id_col].dataType).alias("page_id"), "url", F.array_join("lines", "\n").alias("text")
    ).withColumn("n_chars", F.length("text").cast("long"))
