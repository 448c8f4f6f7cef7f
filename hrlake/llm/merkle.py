"""A manifest of a table as a Merkle tree, with a proof for every row.

Each row is a leaf. Conditional aggregates spread the children of a parent into
columns, one for each slot; the columns joined together give the parent's hash,
and without a child's own column they are its siblings. One such pivot spreads
the descendants of several levels at once, so a tree of a billion leaves takes
eight of them. No task ever holds more than the descendants of one node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hrlake.operators.joins import bounded_broadcast
from hrlake.operators.numbering import dense_number
from hrlake.session import fresh_location

FANOUT = 2
SPREAD = 16  # descendants that one pivot spreads into columns
PATH = "array<struct<before: string, after: string>>"


def joined_hash(*parts: Column) -> Column:
    """The SHA-256 of all parts in a row, as lower-case hex digits."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def row_hash(*values: Column | str) -> Column:
    """The hash of a row. Each value has its length in front, null is ``-``, so different rows read differently."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return joined_hash(*[field(F.col(v) if isinstance(v, str) else v) for v in values])


def _levels(fanout: int) -> int:
    """How many levels one pivot covers."""
    levels = 1
    while fanout ** (levels + 1) <= SPREAD:
        levels += 1
    return levels


def _node(level: int, i: int) -> str:
    return f"node{level}_{i}"


def _stored(df: DataFrame, kind: str) -> DataFrame:
    path = fresh_location(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def grow(leaves: DataFrame, fanout: int = FANOUT) -> list[DataFrame]:
    """The trees over ``leaves`` as tables of pivots, the last with one row for each tree.

    ``leaves`` has ``tree``; ``place``, from 0 without gaps within a tree;
    ``size``, the number of leaves of the tree; ``hash``; and any others. While a
    tree has several nodes, each run of ``fanout`` consecutive ones becomes their
    hash; the last run may be shorter. A single leaf is the root itself.
    """
    levels = _levels(fanout)
    width = fanout**levels
    others = [c for c in leaves.columns if c not in ("tree", "place", "size")]
    nodes = leaves.select("tree", F.col("place").alias("at"), "size", F.struct(*others).alias("node"))
    pivots: list[DataFrame] = []
    while not pivots or pivots[-1].where("at > 0").limit(1).count():
        spread = [F.expr(f"max(if(at % {width} = {k}, node, null)) as slot{k}") for k in range(width)]
        pivot = nodes.groupBy("tree", F.floor(F.col("at") / width).alias("at")).agg(F.max("size").alias("size"), *spread)
        pivot = pivot.selectExpr("*", *[f"slot{k}.hash as {_node(0, k)}" for k in range(width)])
        for level in range(levels):
            # A tree that has come down to one node keeps it.
            open_ = f"size > {fanout ** (len(pivots) * levels + level)}"
            parents = []
            for i in range(width // fanout ** (level + 1)):
                first, *more = [_node(level, i * fanout + k) for k in range(fanout)]
                run = ", ".join([first, *[f"coalesce({node}, '')" for node in more]])
                parents.append(f"if({first} is not null and {open_}, sha2(concat({run}), 256), {first}) as {_node(level + 1, i)}")
            pivot = pivot.selectExpr("*", *parents)
        pivots.append(_stored(pivot, "manifest"))
        nodes = pivots[-1].select("tree", "at", "size", F.struct(F.col(_node(levels, 0)).alias("hash")).alias("node"))
    return pivots


def roots(pivots: list[DataFrame], fanout: int = FANOUT) -> DataFrame:
    """``tree, root`` of each tree."""
    return pivots[-1].select("tree", F.col(_node(_levels(fanout), 0)).alias("root"))


def prove(pivots: list[DataFrame], above: DataFrame, fanout: int = FANOUT) -> DataFrame:
    """Each leaf with its ``tree``, ``place`` and ``path``.

    ``path`` gives for each level the hashes ``before`` and ``after`` the node in
    its run, from the leaf upwards. ``above`` has for each ``tree`` the ``path``
    that goes on from its root, and any other columns, which all its leaves get.
    """
    levels = _levels(fanout)
    width = fanout**levels
    carried = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("at", F.lit(0).cast("long"))
    for stride in reversed(range(len(pivots))):
        slots = []
        for slot in range(width):
            steps = []
            for level in range(levels):
                node = slot // fanout**level
                first = node - node % fanout
                run = [f"coalesce({_node(level, i)}, '')" for i in range(first, first + fanout)]
                before, after = ", ".join(["''", *run[: node - first]]), ", ".join(["''", *run[node - first + 1 :]])
                open_ = f"size > {fanout ** (stride * levels + level)}"
                steps.append(f"if({open_}, struct(concat({before}) as before, concat({after}) as after), null)")
            path = f"concat(filter(array({', '.join(steps)}), s -> s is not null), path)"
            slots.append(f"struct(at * {width} + {slot} as at, slot{slot} as node, {path} as path)")
        below = pivots[stride].join(above, ["tree", "at"]).select("tree", *carried, F.expr(f"explode(array({', '.join(slots)})) as s"))
        below = below.where("s.node is not null")
        above = below.select("tree", *carried, "s.at", "s.path")
    return below.select("tree", F.col("s.at").alias("place"), *carried, "s.path", "s.node.*")


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that follows from a leaf and its path."""
    leaf, path = (F.col(c) if isinstance(c, str) else c for c in (leaf, path))
    return F.aggregate(path, leaf, lambda node, s: joined_hash(s["before"], node, s["after"]))


def manifest(
    docs: DataFrame,
    columns: list[str],
    id_col: str = "doc_id",
    group_col: str = "lang",
    fanout: int = FANOUT,
    also: dict[str, Column] | None = None,
) -> DataFrame:
    """One row per row of ``docs``: its id (as ``doc_id``), the hash of its
    ``columns`` as ``leaf``, the ``subroot`` of its group, the ``root`` over all
    groups, and its ``path`` from the leaf through the subroot to the root.

    Groups follow each other by the bytes of their value, the null group first;
    leaves by id, then by hash, nulls first. Repeated rows are leaves of their
    own. ``also`` adds columns computed from ``docs``. Other columns are ignored.
    An empty table has no rows and no root.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    extra = [column.alias(name) for name, column in (also or {}).items()]
    rows = docs.select(group.alias("group"), F.col(id_col).alias("doc_id"), row_hash(*columns).alias("hash"), *extra)
    numbered = dense_number(rows, ["group", "doc_id", "hash"], "number", start=0)
    sizes = numbered.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = _stored(dense_number(sizes, ["group"], "tree", start=0, small=True), "groups")
    leaves = numbered.join(bounded_broadcast(groups), "group").withColumn("place", F.col("number") - F.col("first"))
    trees = grow(leaves.drop("group", "number", "first"), fanout)

    subroots = roots(trees, fanout).select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"), F.col("root").alias("hash")
    )
    top = grow(subroots, fanout)
    start = roots(top, fanout).withColumn("path", F.array().cast(PATH))
    above = prove(top, start, fanout).select(F.col("place").alias("tree"), "path", F.col("hash").alias("subroot"), "root")
    return prove(trees, above, fanout).withColumnRenamed("hash", "leaf").drop("tree", "place")


def proof_hash(path: Column | str) -> Column:
    """One hash over all siblings of a path, level by level, from left to right."""
    return joined_hash(F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), ""))


def checked(manifest: DataFrame, received: str) -> DataFrame:
    """``manifest`` with the ``folded_root`` that the leaf in the column ``received``
    gives by its path, and ``verified``, whether that is the root."""
    return manifest.withColumn("folded_root", folded(received, "path")).withColumn(
        "verified", F.col("folded_root") == F.col("root")
    )
