"""A form of the analysis table in which no employee can be singled out."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hrlake.operators.features import EMPLOYEE_FEATURES_SQL
from hrlake.operators.insights import tenure_band
from hrlake.operators.joins import bounded_broadcast

TRAITS = ("department_name", "job_title", "tenure_band")
KEPT = ("attrition", "latest_perf_score", "trainings_count", "latest_engagement", "latest_satisfaction")


def anonymous_dataset(features: DataFrame, k: int = 5) -> DataFrame:
    """The rows of ``features`` without id, name, exact tenure and income, such that
    each combination of department, title and tenure band has at least ``k`` rows.

    Rarer combinations lose their title, then also their department (``*`` takes
    the place of each); what is still rare is left out. The counts of the
    combinations, of which there are few, settle that. The rows come in an order
    that says nothing about the ids.
    """
    rows = features.withColumn("tenure_band", tenure_band())
    counts = rows.groupBy(*TRAITS).agg(F.count(F.lit(1)).alias("n")).withColumn("rare", F.col("n") < k)
    alike = F.sum("n").over(Window.partitionBy("rare", "department_name", "tenure_band"))
    counts = counts.withColumn("rarer", F.col("rare") & (alike < k))
    alike = F.sum("n").over(Window.partitionBy("rarer", "tenure_band"))
    shown = counts.withColumn("gone", F.col("rarer") & (alike < k)).where("not gone").select(
        *[F.col(c).alias(f"_{c}") for c in TRAITS],
        F.when(F.col("rarer"), "*").otherwise(F.col("department_name")).alias("department_name"),
        F.when(F.col("rare"), "*").otherwise(F.col("job_title")).alias("job_title"),
    )
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s._{c}")) for c in TRAITS]
    return (
        rows.alias("r")
        .join(bounded_broadcast(shown).alias("s"), same)
        .orderBy(F.xxhash64(F.lit(secrets.token_hex(16)), "r.employee_id"))
        .select("s.department_name", "s.job_title", "r.tenure_band", *[f"r.{c}" for c in KEPT])
    )


ANONYMOUS_DATASET_SQL = f"""
WITH a AS (
  SELECT *, CASE WHEN years_at_company < 2 THEN '0-1' WHEN years_at_company < 5 THEN '2-4' ELSE '5+' END AS tenure_band
  FROM ({EMPLOYEE_FEATURES_SQL})),
b AS (SELECT *, count(*) OVER (PARTITION BY department_name, job_title, tenure_band) < 5 AS rare FROM a),
c AS (SELECT *, rare AND count(*) OVER (PARTITION BY rare, department_name, tenure_band) < 5 AS rarer FROM b),
d AS (SELECT *, rarer AND count(*) OVER (PARTITION BY rarer, tenure_band) < 5 AS gone FROM c)
SELECT CASE WHEN rarer THEN '*' ELSE department_name END AS department_name,
       CASE WHEN rare THEN '*' ELSE job_title END AS job_title,
       tenure_band, attrition, latest_perf_score, trainings_count, latest_engagement, latest_satisfaction
FROM d WHERE NOT gone
"""
