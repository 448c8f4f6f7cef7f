"""Statistics over the analysis table as distributed aggregates.

Each statistic reduces the employee-level table to a handful of numbers in
one aggregation pass (with map-side partial aggregation), and any closing
arithmetic (test statistics, p-values) runs on that one-row result inside
Spark. The p-values come from the regularised incomplete beta and gamma
functions of the Commons Math library bundled with Spark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.functions.exprs import safe_corr
from hrlake.model import MEASURES
from hrlake.operators.quantiles import exact_quantiles
from hrlake.session import stored

_STATS = ("count", "mean", "std", "min", "25%", "50%", "75%", "max")


def _stat_rows(one_row: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Turn a one-row frame with columns ``<stat>|<col>`` into one row per statistic."""
    rows = [
        F.struct(
            F.lit(stat).alias("statistic"),
            *[F.col(f"`{stat}|{c}`").cast("double").alias(c) for c in cols],
        )
        for stat in _STATS
    ]
    return one_row.select(F.inline(F.array(*rows)))


def _summary(cols: tuple[str, ...]) -> list[Column]:
    """All statistics but the quartiles, named ``<stat>|<col>``."""
    aggs: list[Column] = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"count|{c}"),
            F.avg(x).alias(f"mean|{c}"),
            F.stddev_samp(x).alias(f"std|{c}"),
            F.min(x).alias(f"min|{c}"),
            F.max(x).alias(f"max|{c}"),
        ]
    return aggs


def describe_measures(df: DataFrame, cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    Quartiles are exact (linear interpolation at position (n-1)p), whatever the
    number of distinct values. The columns are stored while this runs, as the
    search for the quartiles reads them several times.
    """
    with stored(df.select(*cols), "measures") as values:
        found = values.agg(*_summary(cols)).first().asDict()
        for c, quartiles in exact_quantiles(values, cols, (0.25, 0.5, 0.75)).items():
            found |= {f"{stat}|{c}": q for stat, q in zip(("25%", "50%", "75%"), quartiles)}
    one = df.sparkSession.range(1).select(*[F.lit(v).alias(name) for name, v in found.items()])
    return _stat_rows(one, cols)


def approx_describe_measures(
    df: DataFrame, cols: tuple[str, ...] = MEASURES, accuracy: int = 10000
) -> DataFrame:
    """As ``describe_measures`` with approximate quartiles (rank error about
    n / accuracy), in a single pass."""
    quartiles = [
        F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"_q|{c}") for c in cols
    ]
    one = df.agg(*_summary(cols), *quartiles)
    for c in cols:
        for i, stat in enumerate(("25%", "50%", "75%")):
            one = one.withColumn(f"{stat}|{c}", F.col(f"`_q|{c}`")[i])
    return _stat_rows(one, cols)


def correlation_matrix(df: DataFrame, cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """Pearson matrix with pairwise deletion, one row per measure.

    Each row is turned into one (pair, x, y) record per column pair, and a
    single aggregate grouped by pair computes the co-moments; partial
    aggregation reduces every partition to one row per pair before the
    shuffle. The diagonal is 1 wherever the column has 2 or more values and is
    not constant.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    records = F.array(
        *[
            F.struct(
                F.lit(k).alias("k"),
                F.col(a).cast("double").alias("x"),
                F.col(b).cast("double").alias("y"),
            )
            for k, (a, b) in enumerate(pairs)
        ]
    )
    long = df.select(F.inline(records)).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    n, sxx, syy, sxy = (
        F.count(F.lit(1)),
        F.regr_sxx(F.col("y"), F.col("x")),
        F.regr_syy(F.col("y"), F.col("x")),
        F.regr_sxy(F.col("y"), F.col("x")),
    )
    same = F.col("k").isin([k for k, (a, b) in enumerate(pairs) if a == b])
    r = F.when(
        (n >= 2) & (sxx > 0) & (syy > 0),
        F.when(same, F.lit(1.0)).otherwise(
            F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0))
        ),
    )
    per_pair = long.groupBy("k").agg(r.alias("r"))
    one = per_pair.groupBy().pivot("k", list(range(len(pairs)))).agg(F.first("r"))

    def cell(a: str, b: str) -> Column:
        i, j = sorted((cols.index(a), cols.index(b)))
        return F.col(f"`{pairs.index((cols[i], cols[j]))}`")

    rows = [
        F.struct(F.lit(a).alias("measure"), *[cell(a, b).alias(b) for b in cols]) for a in cols
    ]
    return one.select(F.inline(F.array(*rows)))


def attrition_correlation(features: DataFrame, cols: tuple[str, ...] = MEASURES) -> DataFrame:
    """Pearson correlation of each measure with the 0/1 flag attrition == 'Yes'."""
    flag = F.when(F.col("attrition") == "Yes", 1.0).otherwise(0.0)
    one = features.agg(*[safe_corr(F.col(c).cast("double"), flag).alias(c) for c in cols])
    rows = [F.struct(F.lit(c).alias("measure"), F.col(c).alias("r")) for c in cols]
    return one.select(F.inline(F.array(*rows)))


def _student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t: I_x(dof/2, 1/2) at x = dof / (dof + t^2)."""
    x = dof / (dof + t * t)
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x.cast("double"),
        (dof / 2).cast("double"),
        F.lit(0.5).cast("double"),
    )
    return F.when(x.isNotNull(), beta.cast("double"))


def _chi2_upper_p(chi2: Column, dof: int = 1) -> Column:
    """Upper tail of the chi-square distribution: Q(dof/2, chi2/2)."""
    q = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Gamma"),
        F.lit("regularizedGammaQ"),
        F.lit(dof / 2).cast("double"),
        (chi2 / 2).cast("double"),
    )
    return F.when(chi2.isNotNull(), q.cast("double"))


def welch_t_test(split: DataFrame, value: str = "latest_perf_score", group: str = "is_high") -> DataFrame:
    """Welch's unequal-variance t-test of ``value``, high group minus low group."""
    v = F.col(value).cast("double")
    hi, lo = F.col(group) == F.lit(True), F.col(group) == F.lit(False)
    g = split.agg(
        F.count(F.when(hi, v)).alias("n_hi"),
        F.count(F.when(lo, v)).alias("n_lo"),
        F.avg(F.when(hi, v)).alias("m_hi"),
        F.avg(F.when(lo, v)).alias("m_lo"),
        F.var_samp(F.when(hi, v)).alias("v_hi"),
        F.var_samp(F.when(lo, v)).alias("v_lo"),
    )
    a = F.col("v_hi") / F.col("n_hi")
    b = F.col("v_lo") / F.col("n_lo")
    ok = (F.col("n_hi") >= 2) & (F.col("n_lo") >= 2) & ((a + b) > 0)
    t = F.when(ok, (F.col("m_hi") - F.col("m_lo")) / F.sqrt(a + b))
    dof = F.when(
        ok, (a + b) * (a + b) / (a * a / (F.col("n_hi") - 1) + b * b / (F.col("n_lo") - 1))
    )
    out = g.select(t.alias("t"), dof.alias("dof"), "n_hi", "n_lo")
    return out.select(
        "t",
        "dof",
        F.when(F.col("t").isNotNull(), _student_t_two_sided_p(F.col("t"), F.col("dof"))).alias("p"),
        F.col("n_hi").cast("long"),
        F.col("n_lo").cast("long"),
    )


def chi_square_test(cells: DataFrame) -> DataFrame:
    """Independence test on the 2x2 (recent_training, attrit_flag) table, with
    Yates' continuity correction; NULL when a row or column total is 0."""
    o = {
        (a, b): F.coalesce(
            F.sum(F.when((F.col("recent_training") == a) & (F.col("attrit_flag") == b), F.col("n"))),
            F.lit(0),
        ).cast("double")
        for a in (0, 1)
        for b in (0, 1)
    }
    g = cells.agg(*[o[k].alias(f"o{k[0]}{k[1]}") for k in o])
    r = {a: F.col(f"o{a}0") + F.col(f"o{a}1") for a in (0, 1)}
    c = {b: F.col(f"o0{b}") + F.col(f"o1{b}") for b in (0, 1)}
    n = r[0] + r[1]
    terms = []
    for a in (0, 1):
        for b in (0, 1):
            e = r[a] * c[b] / n
            d = F.greatest(F.abs(F.col(f"o{a}{b}") - e) - 0.5, F.lit(0.0))
            terms.append(d * d / e)
    ok = (r[0] > 0) & (r[1] > 0) & (c[0] > 0) & (c[1] > 0)
    chi2 = F.when(ok, terms[0] + terms[1] + terms[2] + terms[3])
    out = g.select(chi2.alias("chi2"))
    return out.select(
        "chi2",
        F.lit(1).cast("long").alias("dof"),
        F.when(F.col("chi2").isNotNull(), _chi2_upper_p(F.col("chi2"))).alias("p"),
    )


def _fit_sums(df: DataFrame, x: str, y: str) -> DataFrame:
    xc, yc = F.col(x).cast("double"), F.col(y).cast("double")
    both = xc.isNotNull() & yc.isNotNull()
    return df.agg(
        F.regr_count(yc, xc).alias("n"),
        F.regr_sxx(yc, xc).alias("sxx"),
        F.regr_sxy(yc, xc).alias("sxy"),
        F.regr_avgx(yc, xc).alias("mx"),
        F.regr_avgy(yc, xc).alias("my"),
        F.min(F.when(both, xc)).alias("lo"),
        F.max(F.when(both, xc)).alias("hi"),
    ).select(
        "*",
        F.when((F.col("n") >= 2) & (F.col("sxx") > 0), F.col("sxy") / F.col("sxx")).alias("slope"),
    ).withColumn("intercept", F.col("my") - F.col("slope") * F.col("mx"))


def linear_fit(df: DataFrame, x: str = "trainings_count", y: str = "latest_perf_score") -> DataFrame:
    """Least-squares line ``y = slope * x + intercept`` over complete pairs;
    slope and intercept are NULL below 2 pairs or for a constant x."""
    return _fit_sums(df, x, y).select("slope", "intercept", F.col("n").cast("long").alias("n"))


def fitted_line(
    df: DataFrame, x: str = "trainings_count", y: str = "latest_perf_score", points: int = 50
) -> DataFrame:
    """The fitted line evaluated at ``points`` evenly spaced x from min to max
    of the complete pairs; no rows when there is no line."""
    steps = max(int(points) - 1, 1)
    fit = _fit_sums(df, x, y).where(F.col("slope").isNotNull())
    grid = fit.select(
        "lo", "hi", "slope", "intercept",
        F.explode(F.sequence(F.lit(0), F.lit(int(points) - 1))).alias("i"),
    )
    xv = F.col("lo") + F.col("i") * (F.col("hi") - F.col("lo")) / steps
    return grid.select(
        F.col("i").cast("int").alias("i"),
        xv.alias("x"),
        (F.col("slope") * xv + F.col("intercept")).alias("y_hat"),
    )


def scatter_counts(df: DataFrame, x: str = "trainings_count", y: str = "latest_perf_score") -> DataFrame:
    """Employees per distinct complete (x, y) pair."""
    return (
        df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
        .groupBy(x, y)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def histogram(df: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of the non-null values of ``col``, empty bins
    included; the maximum falls in the last bin, and a constant column gives
    one bin with lo = hi."""
    v = df.where(F.col(col).isNotNull()).select(F.col(col).cast("double").alias("v"))
    rng = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi"), F.count("v").alias("cnt"))
    # One scalar subquery carries both ends, so the values are scanned once for them.
    ends = rng.select(F.struct("lo", "hi")).scalar()
    lo, hi = ends.getField("lo"), ends.getField("hi")
    w = (hi - lo) / F.lit(float(bins))
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.lit(int(bins)), (F.floor((F.col("v") - lo) / w) + 1).cast("int"))
    )
    counts = v.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = rng.where(F.col("cnt") > 0).select(
        "lo",
        "hi",
        F.explode(
            F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(int(bins))))
        ).alias("bin"),
    )
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    grid = grid.select(
        F.col("bin").cast("int").alias("bin"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + (F.col("bin") - 1) * width).alias("lo"),
        F.when(F.col("hi") == F.col("lo"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * width).alias("hi"),
    )
    return (
        grid.join(counts, "bin", "left")
        .select("bin", "lo", "hi", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
        .orderBy("bin")
    )


def approx_quartiles_by_group(
    df: DataFrame, group: str, col: str, accuracy: int = 10000
) -> DataFrame:
    """n and approximate 25/50/75% values of ``col`` per ``group``.

    ``percentile_approx`` merges fixed-size summaries, so a group holding most
    rows costs no more memory than a small one.
    """
    q = F.percentile_approx(F.col(col), [0.25, 0.5, 0.75], accuracy)
    return (
        df.groupBy(group)
        .agg(F.count(col).alias("n"), q.alias("q"))
        .select(
            group,
            F.col("n").cast("long"),
            F.col("q")[0].alias("p25"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"),
        )
    )


def _histogram_sql(col: str, bins: int = 10) -> str:
    w = f"((r.hi - r.lo) / {float(bins)})"
    return f"""
WITH v AS (SELECT CAST({col} AS DOUBLE) AS v FROM employees WHERE {col} IS NOT NULL),
r AS (SELECT min(v) AS lo, max(v) AS hi, count(*) AS c FROM v),
b AS (SELECT CASE WHEN r.hi = r.lo THEN 1
                  ELSE least({bins}, CAST(1 + floor((v.v - r.lo) / {w}) AS INTEGER)) END AS bin
      FROM v, r),
g AS (SELECT CAST(x AS INTEGER) AS bin FROM r, range(1, CASE WHEN r.hi = r.lo THEN 2 ELSE {bins + 1} END) t(x)
      WHERE r.c > 0)
SELECT g.bin,
       CASE WHEN r.hi = r.lo THEN r.lo ELSE r.lo + (g.bin - 1) * {w} END AS lo,
       CASE WHEN r.hi = r.lo THEN r.hi ELSE r.lo + g.bin * {w} END AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n
FROM g, r ORDER BY g.bin
"""


# Equal-width histograms of monthly income and of tenure, 10 bins.
SALARY_HISTOGRAM_SQL = _histogram_sql("monthly_income")
TENURE_HISTOGRAM_SQL = _histogram_sql("years_at_company")
