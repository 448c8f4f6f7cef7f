"""Storing the ten tables so that every declared constraint holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hrlake.model import FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS, SCHEMAS, TABLES, UNIQUE
from hrlake.operators.joins import bounded_broadcast
from hrlake.operators.quality import audit_constraints
from hrlake.plans.database import Snapshot, together
from hrlake.sources.tables import HR

LOOKUPS = ("departments", "job_roles", "surveys", "training_programs", "benefits")
FACTS = ("performance_reviews", "survey_responses", "employee_training", "employee_benefits")


def _own_rules(table: str) -> Column:
    """The first not-null or length rule that a row breaks, or NULL."""
    required = (PRIMARY_KEYS[table], *NOT_NULL.get(table, ()))
    broken = [F.when(F.col(c).isNull(), F.lit(f"{c}: not_null")) for c in required]
    broken += [
        F.when(F.char_length(c) > limit, F.lit(f"{c}: length"))
        for (t, c), limit in MAX_LENGTHS.items()
        if t == table
    ]
    return F.coalesce(*broken)


def _mark_orphans(rows: DataFrame, given: DataFrame, column: str, stored: DataFrame) -> DataFrame:
    """Add the reason to rows whose value of ``column`` is no stored key;
    ``given`` is the table that the rows come from.

    Only the distinct missing values are joined to the rows, so a frequent
    valid value never gathers in one task.
    """
    values = given.select(column).where(F.col(column).isNotNull()).distinct()
    missing = values.join(stored.toDF(column), column, "left_anti").withColumn("_orphan", F.lit(True))
    reason = F.coalesce("reason", F.when(F.col("_orphan"), F.lit(f"{column}: foreign_key")))
    return rows.join(bounded_broadcast(missing), column, "left").withColumn("reason", reason).drop("_orphan")


def _mark_repeated(rows: DataFrame, table: str, column: str) -> DataFrame:
    """Of the rows without a reason that share ``column``, leave the one with the smallest id."""
    columns = SCHEMAS[table].names
    # Rows without a value don't compete; their contents spread them over the tasks.
    spread = F.when(F.col(column).isNull(), F.xxhash64(*columns))
    place = F.row_number().over(
        Window.partitionBy(column, spread).orderBy(F.col("reason").asc_nulls_first(), *columns)
    )
    return rows.withColumn("_place", place).withColumn(
        "reason", F.coalesce("reason", F.when(F.col("_place") > 1, F.lit(f"{column}: unique")))
    ).drop("_place")


def check_table(hr: HR, table: str, stored: HR) -> DataFrame:
    """The distinct rows of ``table`` with their number of ``copies`` and the
    ``reason`` for which they are rejected, NULL for rows to store.

    ``stored`` holds the tables that the foreign keys point at, as stored.
    """
    rows = hr.table(table).groupBy(*SCHEMAS[table].names).agg(F.count(F.lit(1)).alias("copies"))
    rows = rows.withColumn("reason", _own_rules(table))
    for (owner, column), (target, key) in FOREIGN_KEYS.items():
        if owner == table:
            rows = _mark_orphans(rows, hr.table(table), column, stored.table(target).select(key))
    for column in (PRIMARY_KEYS[table], *UNIQUE.get(table, ())):
        rows = _mark_repeated(rows, table, column)
    return rows


def enforce_constraints(hr: HR, folder: str) -> DataFrame:
    """Write the ten tables to ``folder`` without the rows that break a rule.

    Rejected rows go to ``<table>_rejected`` with the broken rule, and the audit
    of the written tables to ``audit``. A rejected row counts as absent for the
    tables that point at it. Running it again after a stop finishes the same
    folder. Returns the numbers of stored, repeated and rejected rows per table.
    """
    snapshot = Snapshot(hr.spark, folder)
    stored = HR.at(hr.spark, snapshot.folder)

    def store(table: str) -> DataFrame:
        checked = snapshot.step(f"{table}_checked", lambda: check_table(hr, table, stored))
        snapshot.step(table, lambda: checked.where(F.col("reason").isNull()))
        snapshot.step(f"{table}_rejected", lambda: checked.where(F.col("reason").isNotNull()))
        kept = F.count_if(F.col("reason").isNull())
        return checked.agg(
            F.lit(table).alias("table"),
            kept.alias("stored"),
            F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeated"),
            (F.count(F.lit(1)) - kept).alias("rejected"),
        )

    counts = {}
    for group in (LOOKUPS, ("employees",), FACTS):
        counts |= zip(group, together(*[lambda t=t: store(t) for t in group]))
    snapshot.step("audit", lambda: audit_constraints(stored))
    return reduce(DataFrame.unionByName, [counts[t] for t in TABLES])
