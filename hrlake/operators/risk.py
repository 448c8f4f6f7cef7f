"""Risk of leaving, by logistic regression over the employee measures."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.model import MEASURES
from hrlake.session import stored

PENALTY = 0.005  # of the sum of squared weights, beside the mean log loss


def _scaled(features: DataFrame, measures: tuple[str, ...]) -> list[Column]:
    """Each measure with mean 0 and sample deviation 1; a missing value is the
    mean, a constant or empty measure is 0."""
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for m in measures:
        x = F.col(m).cast("double")
        aggregates += [
            F.avg(x).alias(f"mean_{m}"),
            (F.var_pop(x) * F.count(x)).alias(f"squares_{m}"),
            (F.min(x) < F.max(x)).alias(f"varies_{m}"),
        ]
    stats = features.agg(*aggregates).first()
    columns = []
    for m in measures:
        if stats[f"varies_{m}"]:
            deviation = (stats[f"squares_{m}"] / (stats["rows"] - 1)) ** 0.5
            z = F.coalesce((F.col(m).cast("double") - stats[f"mean_{m}"]) / deviation, F.lit(0.0))
        else:
            z = F.lit(0.0)
        columns.append(z.alias(m))
    return columns


def _leaver() -> Column:
    return F.coalesce(F.col("attrition") == "Yes", F.lit(False))


def _fitted(features: DataFrame, measures: tuple[str, ...]) -> Column | None:
    """The probability of leaving as learned from ``features``, for a row of any
    table like it; None unless some left and some stayed."""
    if features.where(_leaver()).isEmpty() or features.where(~_leaver()).isEmpty():
        return None
    scaled = _scaled(features, measures)
    rows = VectorAssembler(inputCols=list(measures), outputCol="x").transform(
        features.select(_leaver().cast("double").alias("y"), *scaled)
    )
    model = LogisticRegression(
        featuresCol="x", labelCol="y", regParam=2 * PENALTY, standardization=False, maxIter=500, tol=1e-12
    ).fit(rows)
    margin = F.lit(float(model.intercept))
    for weight, z in zip(model.coefficients.toArray(), scaled):
        margin = margin + F.lit(float(weight)) * z
    # This form keeps its precision for very small probabilities.
    return 1 / (1 + F.exp(-margin))


def attrition_risk(features: DataFrame, measures: tuple[str, ...] = MEASURES) -> DataFrame:
    """Each remaining employee's probability of leaving.

    The model learns from all rows of ``features``, leavers being those with
    attrition exactly 'Yes'. Without any leaver the risk is NULL. The table is
    read in every step of the fit, so pass a stored one.
    """
    risk = _fitted(features, measures)
    if risk is None:
        risk = F.lit(None).cast("double")
    return features.where(~_leaver()).select("employee_id", risk.alias("risk"))


def check_attrition_model(features: DataFrame, measures: tuple[str, ...] = MEASURES, folds: int = 5) -> DataFrame:
    """How well the model tells leavers from stayers among employees it hasn't seen.

    Employees are split by id, and each fold is judged by a model of the others:
    ``expected_leavers`` is the sum of its probabilities, ``auc`` the share of
    pairs of a leaver and a stayer in which the leaver has the larger one, equal
    ones counting half. Either is NULL where it has no value. Pass a stored table.
    """
    fold = F.pmod("employee_id", F.lit(folds)).cast("int")
    risk = F.lit(None).cast("double")
    for k in range(folds):
        fitted = _fitted(features.where(fold != k), measures)
        if fitted is not None:
            risk = F.when(fold == k, fitted).otherwise(risk)
    judged = features.select(fold.alias("fold"), _leaver().cast("double").alias("y"), risk.alias("p"))
    rank = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", numBins=0)
    with stored(judged, "judged") as judged:
        totals = judged.groupBy("fold").agg(F.count(F.lit(1)), F.sum("y").cast("long"), F.sum("p")).orderBy("fold").collect()
        rows = [
            (k, n, left, expected, rank.evaluate(judged.where(F.col("fold") == k)) if expected is not None and 0 < left < n else None)
            for k, n, left, expected in totals
        ]
    return features.sparkSession.createDataFrame(
        rows, "fold int, employees long, leavers long, expected_leavers double, auc double"
    )
