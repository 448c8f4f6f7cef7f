"""Exact quantiles of columns with any number of distinct values.

A sketch proposes values near each wanted rank, and one pass counts how many
values lie below and at each of them. Either one of them stands at the rank, or
the rank lies between two, and the next sketch looks only there. Each round
leaves about one value in some thousands, so even very long columns need only a
few, and no task ever holds more than the sketches.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, floor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000  # a sketch is off by at most one rank in this many


class _Span(NamedTuple):
    """The values between two others, both excluded; None is no bound."""

    low: float | None
    high: float | None
    before: int  # values up to ``low``
    inside: int

    def holds(self, x: Column) -> Column:
        bounds = [x > F.lit(self.low)] if self.low is not None else []
        bounds += [x < F.lit(self.high)] if self.high is not None else []
        return reduce(Column.__and__, bounds, x.isNotNull())


def _values_at(df: DataFrame, wanted: set[tuple[str, int]], sizes: dict[str, int]) -> dict[tuple[str, int], float]:
    """The value of each (column, rank), ranks counting from 0 in ascending order."""
    found: dict[tuple[str, int], float] = {}
    spans: dict[tuple[str, _Span], list[int]] = {}
    for c, r in wanted:
        spans.setdefault((c, _Span(None, None, 0, sizes[c])), []).append(r)
    while spans:
        near = []
        for (c, span), ranks in spans.items():
            middle = [(r - span.before + 0.5) / span.inside for r in ranks]
            shares = sorted(min(max(m + d / ACCURACY, 0.0), 1.0) for m in middle for d in (-1.5, 0, 1.5))
            near.append(F.percentile_approx(F.when(span.holds(F.col(c)), F.col(c)), shares, ACCURACY))
        pivots = [list(dict.fromkeys(p)) for p in df.agg(*[a.alias(str(i)) for i, a in enumerate(near)]).first()]
        counts = [
            F.array(*[n for p in some for n in (F.count_if(F.col(c) < F.lit(p)), F.count_if(F.col(c) == F.lit(p)))])
            for (c, _), some in zip(spans, pivots)
        ]
        counted = df.agg(*[a.alias(str(i)) for i, a in enumerate(counts)]).first()
        narrower: dict[tuple[str, _Span], list[int]] = {}
        for ((c, span), ranks), some, n in zip(spans.items(), pivots, counted):
            for r in ranks:
                low, before, high, end = span.low, span.before, span.high, span.before + span.inside
                for pivot, less, equal in zip(some, n[::2], n[1::2]):
                    if r < less:
                        high, end = pivot, less
                        break
                    if r < less + equal:
                        found[c, r] = pivot
                        break
                    low, before = pivot, less + equal
                if (c, r) not in found:
                    narrower.setdefault((c, _Span(low, high, before, end - before)), []).append(r)
        spans = narrower
    return found


def exact_quantiles(df: DataFrame, cols: tuple[str, ...], points: tuple[float, ...]) -> dict[str, list[float | None]]:
    """For each column its quantiles at ``points``, interpolated linearly at the
    0-based position ``(n - 1) * point`` of the sorted values.

    NULLs are skipped; a column without values has None. ``df`` is read several
    times, so pass a stored one.
    """
    values = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    sizes = dict(zip(cols, values.agg(*[F.count(c) for c in cols]).first()))
    places = {c: [(sizes[c] - 1) * p for p in points] for c in cols if sizes[c]}
    at = _values_at(values, {(c, r) for c, some in places.items() for p in some for r in (floor(p), ceil(p))}, sizes)

    def between(c: str, place: float) -> float:
        low, high = at[c, floor(place)], at[c, ceil(place)]
        return low if low == high else (ceil(place) - place) * low + (place - floor(place)) * high

    return {c: [between(c, p) for p in places[c]] if c in places else [None] * len(points) for c in cols}
