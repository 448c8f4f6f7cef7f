"""Column expressions used across the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def idiv(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``a div b``)."""
    return F.call_function("div", a, b)


def mean2(total: Column, n: Column) -> Column:
    """Mean of ``n`` non-negative integers summing to ``total``, rounded half up
    to 2 places, as DECIMAL(4,2); NULL when ``n`` is 0.

    Works on integer hundredths, ``(200*total + n) div (2*n)``, so no floating
    point value is ever rounded (a double 1.005 would round the wrong way).
    """
    hundredths = idiv(total.cast("long") * 200 + n, n * 2)
    return F.when(n > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(4,2)"))


def pct2(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 places, as DECIMAL(5,2);
    NULL when ``whole`` is 0."""
    hundredths = idiv(part.cast("long") * 20000 + whole, whole * 2)
    return F.when(whole > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def draw(seed: int, salt: str, *keys: Column | str) -> Column:
    """Seeded pseudo-random long for a row, fixed by seed, a per-column salt and
    the row's keys.

    It is a 64-bit hash of its inputs, so it is the same on every run, on any
    partitioning, and after a task is retried; ``rand(seed)`` is none of these.
    """
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *cols)


def pick(seed: int, salt: str, n: Column | int, *keys: Column | str) -> Column:
    """Seeded draw spread uniformly over ``0 .. n-1``."""
    n_col = n if isinstance(n, Column) else F.lit(int(n))
    return F.pmod(draw(seed, salt, *keys), n_col.cast("long"))


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, one space, last name, as stored."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def latest(*order_then_values: str) -> Column:
    """Aggregate picking one row per group: the largest by the leading fields.

    ``latest('review_date', 'review_id', 'score')`` returns the struct of the
    row with the largest review_date, then review_id. Unlike a window it is a
    plain aggregate with a map-side partial step, so a key holding a large
    share of the rows still reduces to one row per partition before the
    shuffle, and repeated copies of a row leave the result unchanged.
    """
    return F.max(F.struct(*[F.col(c) for c in order_then_values]))


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``; used on fact tables whose repeated rows are copies.

    Catalyst rewrites this as an aggregate on ``key`` and prunes every column
    the caller does not read, so the shuffle carries only the needed columns.
    """
    return df.dropDuplicates([key])


def safe_corr(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation over the rows where both sides are non-null; NULL
    for fewer than 2 such rows or a constant side (never a division error)."""
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    sxy = F.regr_sxy(yc, xc)
    sxx = F.regr_sxx(yc, xc)
    syy = F.regr_syy(yc, xc)
    return F.when(
        (F.regr_count(yc, xc) >= 2) & (sxx > 0) & (syy > 0),
        F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)),
    )
