"""Running caller-supplied SQL over the HR tables."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame

from hrlake.model import TABLES
from hrlake.sources.tables import HR


def run_sql(hr: HR, sql: str, params: dict[str, Any] | None = None) -> DataFrame:
    """Run ``sql`` with the ten tables visible under their own names.

    The tables are temporary views while Spark reads the text; afterwards the
    caller's views of the same names are back and no other stays behind. Named
    parameters (``:name`` in the text) are bound from ``params`` by Spark, never
    spliced into the text.
    """
    catalog = hr.spark.catalog
    taken = {t.name for t in catalog.listTables() if t.isTemporary}
    before = {name: hr.spark.table(name) for name in TABLES if name in taken}
    try:
        for name in TABLES:
            hr.table(name).createOrReplaceTempView(name)
        return hr.spark.sql(sql, args=params or None)
    finally:
        for name in TABLES:
            catalog.dropTempView(name)
        for name, view in before.items():
            view.createOrReplaceTempView(name)


# Headcount and leavers per department for departments with at least
# ``:min_headcount`` staff: the sample statement the SQL job runs by default.
HEADCOUNT_SQL = """
SELECT d.department_name, count(*) AS headcount,
       count_if(e.attrition = 'Yes') AS leavers
FROM employees e JOIN departments d ON d.department_id = e.department_id
GROUP BY d.department_name
HAVING count(*) >= :min_headcount
ORDER BY headcount DESC, d.department_name
"""
