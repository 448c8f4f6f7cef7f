"""Audits and overviews of the ten HR tables.

Parquet stores no keys or constraints, so the declared rules (primary keys,
not-null, unique, text length, foreign keys) are checked after the fact and
reported as violation counts. Each table is audited in one aggregation pass,
and all its foreign keys in a second one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.model import FOREIGN_KEYS, MAX_LENGTHS, NOT_NULL, PRIMARY_KEYS, TABLES, UNIQUE
from hrlake.operators.joins import bounded_broadcast
from hrlake.sources.tables import HR


def _rules(table: str) -> list[tuple[str, str]]:
    """(column, rule) pairs for ``table`` other than foreign keys, in a fixed order."""
    pk = PRIMARY_KEYS[table]
    rules = [(pk, "not_null"), (pk, "unique")]
    rules += [(c, "not_null") for c in NOT_NULL.get(table, ())]
    rules += [(c, "unique") for c in UNIQUE.get(table, ())]
    rules += [(c, "length") for (t, c) in MAX_LENGTHS if t == table]
    return rules


def audit_constraints(hr: HR) -> DataFrame:
    """One row per (table, column, rule) with its violation count, zeros included.

    not_null counts NULL rows; unique counts rows minus distinct non-null values;
    length counts values longer than declared; foreign_key counts rows whose
    non-null value has no match. NULLs pass unique, length and foreign_key.
    """
    parts: list[DataFrame] = []
    for table in TABLES:
        df = hr.table(table)
        aggs = []
        for col, rule in _rules(table):
            c = F.col(col)
            if rule == "not_null":
                v = F.count_if(c.isNull())
            elif rule == "unique":
                v = F.count(c) - F.count_distinct(c)
            else:
                v = F.count_if(F.char_length(c) > MAX_LENGTHS[(table, col)])
            aggs.append(v.cast("long").alias(f"{col}|{rule}"))
        one = df.agg(*aggs)
        rows = [
            F.struct(
                F.lit(table).alias("table"),
                F.lit(col).alias("column"),
                F.lit(rule).alias("rule"),
                F.col(f"`{col}|{rule}`").alias("violations"),
            )
            for col, rule in _rules(table)
        ]
        parts.append(one.select(F.inline(F.array(*rows))))
    parts.append(_foreign_key_violations(hr))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _foreign_key_violations(hr: HR) -> DataFrame:
    """Violation counts of all foreign keys, with one scan of each table.

    The references of a table become one stream of (column, value), which is
    counted before it meets the referenced keys, so a value that most rows hold
    crosses the network once from each task.
    """
    # Keys and referenced tables go by number: long texts that are all alike make grouping and sorting slow.
    rules, refs = list(FOREIGN_KEYS), list(dict.fromkeys(FOREIGN_KEYS.values()))
    counted, keys = [], []
    for table in dict.fromkeys(table for table, _ in rules):
        references = [
            F.struct(F.lit(i).alias("rule"), F.lit(refs.index(FOREIGN_KEYS[of, col])).alias("ref"), F.col(col).alias("value"))
            for i, (of, col) in enumerate(rules)
            if of == table
        ]
        values = hr.table(table).select(F.inline(F.array(*references))).where("value is not null")
        counted.append(values.groupBy("rule", "ref", "value").agg(F.count(F.lit(1)).alias("n")))
    # A foreign key without any value has no violations.
    none = [f"({i}, {refs.index(ref)}, cast(null as bigint), 0L)" for i, ref in enumerate(FOREIGN_KEYS.values())]
    counted.append(hr.spark.sql(f"SELECT * FROM VALUES {', '.join(none)} AS t(rule, ref, value, n)"))
    for i, (ref, key) in enumerate(refs):
        keys.append(hr.table(ref).select(F.lit(i).alias("ref"), F.col(key).alias("value")).distinct().withColumn("known", F.lit(True)))

    def named(part: int) -> Column:
        return F.element_at(F.array(*[F.lit(rule[part]) for rule in rules]), F.col("rule") + 1)

    return (
        reduce(DataFrame.union, counted)
        .join(reduce(DataFrame.union, keys), ["value", "ref"], "left")
        .groupBy("rule")
        .agg(F.sum(F.when(F.col("known").isNull(), F.col("n")).otherwise(0)).cast("long").alias("violations"))
        .select(named(0).alias("table"), named(1).alias("column"), F.lit("foreign_key").alias("rule"), "violations")
    )


def table_row_counts(hr: HR) -> DataFrame:
    """Stored row count of each of the ten tables, repeats included."""
    parts = [
        hr.table(t).agg(F.count(F.lit(1)).cast("long").alias("count")).select(
            F.lit(t).alias("t"), "count"
        )
        for t in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS t, count(*) AS count FROM {t}" for t in TABLES
)


def employee_preview(hr: HR, n: int = 10) -> DataFrame:
    """The ``n`` employees with the smallest ids, with department and title.

    The top ``n`` are taken first (a per-partition top-n, then a merge of
    those), so only ``n`` rows meet the lookups.
    """
    first = hr.employees.select(
        "employee_id", "first_name", "last_name", "department_id", "job_id",
        "years_at_company", "monthly_income", "attrition",
    ).orderBy("employee_id").limit(int(n))
    depts = bounded_broadcast(hr.departments.select("department_id", "department_name"))
    roles = bounded_broadcast(hr.job_roles.select("job_id", "job_title"))
    return (
        first.join(depts, "department_id", "left")
        .join(roles, "job_id", "left")
        .select(
            "employee_id", "first_name", "last_name", "department_name", "job_title",
            "years_at_company", "monthly_income", "attrition",
        )
        .orderBy("employee_id")
    )


EMPLOYEE_PREVIEW_SQL = """
SELECT e.employee_id, e.first_name, e.last_name, d.department_name, j.job_title,
       e.years_at_company, e.monthly_income, e.attrition
FROM (SELECT * FROM employees ORDER BY employee_id LIMIT 10) e
LEFT JOIN departments d ON d.department_id = e.department_id
LEFT JOIN job_roles j ON j.job_id = e.job_id
ORDER BY e.employee_id
"""


def _audit_sql() -> str:
    parts = []
    for table in TABLES:
        for col, rule in _rules(table):
            if rule == "not_null":
                v = f"count(*) FILTER (WHERE {col} IS NULL)"
            elif rule == "unique":
                v = f"count({col}) - count(DISTINCT {col})"
            else:
                v = f"count(*) FILTER (WHERE length({col}) > {MAX_LENGTHS[(table, col)]})"
            parts.append(
                f"SELECT '{table}' AS \"table\", '{col}' AS \"column\", '{rule}' AS rule, "
                f"CAST({v} AS BIGINT) AS violations FROM {table}"
            )
    for (table, col), (ref, key) in FOREIGN_KEYS.items():
        parts.append(
            f"SELECT '{table}', '{col}', 'foreign_key', CAST(count(*) AS BIGINT) FROM {table} t "
            f"WHERE t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{key} = t.{col})"
        )
    return "\nUNION ALL\n".join(parts)


# The audit stated in SQL, rule for rule, from the same declared metadata.
AUDIT_CONSTRAINTS_SQL = _audit_sql()
