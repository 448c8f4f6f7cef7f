"""Manifests against a plain Merkle tree."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from hrlake.llm import merkle


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes, fanout):
    """The root over ``nodes`` and the (before, after) steps of each of them."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, path in enumerate(paths):
            first = at[k] - at[k] % fanout
            run = nodes[first : first + fanout]
            path.append(("".join(run[: at[k] - first]), "".join(run[at[k] - first + 1 :])))
            at[k] //= fanout
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0], paths


@pytest.mark.parametrize("fanout", [2, 3, 20])
def test_manifest_equals_plain_tree(spark, fanout):
    sizes = {None: 3, "": 1, "de": 37, "en": 300, "é": 2}
    rows = [(i, lang, f"text {i % 50}" if i % 9 else None, 1) for lang, n in sizes.items() for i in range(n)]
    rows += [(5, "de", "text 5", 1), (None, "de", None, None)]  # a repeated row and one without an id
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, size int").repartition(5)
    got = merkle.manifest(docs, ["doc_id", "text"], fanout=fanout)
    got = merkle.checked(got.withColumn("received", F.when(F.col("doc_id") == 7, sha("other")).otherwise(F.col("leaf"))), "received")

    def field(v):
        return "-" if v is None else f"{len(str(v).encode())}:{v}"

    groups = []
    for lang in sizes:
        mine = [(i, sha(field(i) + field(text))) for i, of, text, _ in rows if of == lang]
        groups.append(sorted(mine, key=lambda r: (r[0] is not None, r[0] or 0, r[1])))
    trees = [plain_tree([leaf for _, leaf in group], fanout) for group in groups]
    root, tops = plain_tree([subroot for subroot, _ in trees], fanout)
    want = [
        (i, leaf, subroot, root, path + top, i != 7)
        for group, (subroot, paths), top in zip(groups, trees, tops)
        for (i, leaf), path in zip(group, paths)
    ]
    found = [(r.doc_id, r.leaf, r.subroot, r.root, [tuple(s) for s in r.path], r.verified) for r in got.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_empty_and_single(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    assert merkle.manifest(docs.where("false"), ["text"]).collect() == []
    (only,) = merkle.manifest(docs, ["text"]).collect()
    assert only.leaf == only.subroot == only.root == sha("1:a") and only.path == []
