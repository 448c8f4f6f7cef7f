"""Exact quantiles, with sketches coarse enough to need several rounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hrlake.operators import quantiles

POINTS = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)


@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_equal_sorted_values(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    cols = {
        "spread": F.xxhash64("id") / 1e6,
        "halves": F.when(F.col("id") < 10_000, -1).otherwise(7),  # the median lies between two frequent values
        "hot": F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(500),
        "sparse": F.when(F.col("id") % 5000 == 1, F.col("id")),
        "one": F.when(F.col("id") == 4, 2.5),
        "none": F.lit(None).cast("int"),
    }
    df = spark.range(20_000).select(*[c.alias(name) for name, c in cols.items()]).checkpoint()
    want = df.agg(*[F.percentile(c, list(POINTS)).alias(c) for c in cols]).first()
    got = quantiles.exact_quantiles(df, tuple(cols), POINTS)
    for c in cols:
        assert got[c] == (want[c] or [None] * len(POINTS)), c


def test_quantiles_of_an_empty_table(spark):
    assert quantiles.exact_quantiles(spark.range(0), ("id",), (0.5,)) == {"id": [None]}
