"""Bringing the staff tables up to date from the next staff extract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hrlake.model import SCHEMAS
from hrlake.operators.build import build_employees
from hrlake.operators.numbering import dense_number
from hrlake.sources.extract import load_hr_extract, read_extract_csv
from hrlake.sources.snapshot import write_table
from hrlake.sources.tables import HR, table_path

KEPT = ("employee_id", "first_name", "last_name", "email")


def extend_lookup(lookup: DataFrame, names: DataFrame) -> DataFrame:
    """``lookup`` (id, name) with the names it lacks, numbered on in code-point order."""
    key, name = lookup.columns
    new = names.toDF(name).where(F.col(name).isNotNull()).distinct().join(lookup, name, "left_anti")
    start = lookup.agg(F.coalesce(F.max(key), F.lit(0)) + 1).first()[0]
    return lookup.unionByName(dense_number(new, [name], key, start=start, small=True).select(key, name))


def _first_ids(lookup: DataFrame) -> DataFrame:
    key, name = lookup.columns
    return lookup.groupBy(name).agg(F.min(key).alias(key)).select(key, name)


def merge_staff(employees: DataFrame, records: DataFrame) -> DataFrame:
    """``employees`` updated from ``records``, with ``change``: added, updated or unchanged.

    Known employees keep their names and address, and any value that their
    record lacks. Employees without a record stay as they are.
    """
    names = SCHEMAS["employees"].names
    old, new = employees.alias("old"), records.alias("new")
    is_new = F.col("old.employee_id").isNull() & F.col("new.employee_id").isNotNull()
    updated = {
        c: F.coalesce(f"old.{c}", F.when(is_new, F.col(f"new.{c}"))) if c in KEPT
        else F.coalesce(f"new.{c}", f"old.{c}")
        for c in names
    }
    differs = F.lit(False)
    for c in names:
        if c not in KEPT:
            differs = differs | ~updated[c].eqNullSafe(F.col(f"old.{c}"))
    change = F.when(is_new, "added").when(differs, "updated").otherwise("unchanged")
    return old.join(new, F.col("old.employee_id") == F.col("new.employee_id"), "full").select(
        *[value.alias(c) for c, value in updated.items()], change.alias("change")
    )


def refresh_staff_from_csv(hr: HR, extract: str, folder: str) -> DataFrame:
    """Update employees, departments and job roles from the CSV file ``extract``.

    The three updated tables are written to ``folder``, which must not hold the
    tables being read, beside ``extract_quarantine`` with the invalid rows and
    their reasons. Returns all employees with their ``change``.
    """
    raw = write_table(read_extract_csv(hr.spark, extract), table_path(folder, "extract"))
    valid, quarantine = load_hr_extract(raw)
    quarantine.write.mode("overwrite").parquet(table_path(folder, "extract_quarantine"))
    departments = write_table(
        extend_lookup(hr.departments, raw.select("Department")), table_path(folder, "departments")
    )
    roles = write_table(extend_lookup(hr.job_roles, raw.select("JobRole")), table_path(folder, "job_roles"))
    records = build_employees(valid, _first_ids(departments), _first_ids(roles))
    merged = write_table(merge_staff(hr.employees, records), table_path(folder, "employee_changes"))
    merged.drop("change").write.mode("overwrite").parquet(table_path(folder, "employees"))
    return merged
