"""Phrase counts and scores against SQL and plain counting."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from conftest import assert_same_rows, duck

from hrlake.llm.phrases import COLLOCATIONS_SQL, add_up, collocations, count_phrases, frequent_phrases, possible_phrases


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_collocations_equal_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    con = duck(root)
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{root}/documents.parquet')")
    assert_same_rows(collocations(spark.read.parquet(f"{root}/documents.parquet")).collect(), con.sql(COLLOCATIONS_SQL).fetchall())


@pytest.mark.parametrize("slots", [1 << 16, 3])
def test_frequent_phrases_equal_plain_counts_however_small_the_table(spark, slots):
    rng = random.Random(5)
    texts = [" ".join(rng.choices("A b ç d-d", k=1) + rng.choices(["a", "b", "ç", "x.", "y\ny"], k=rng.randrange(9))) for _ in range(300)]
    texts += [None, "", " \t ", "...", *texts[:40]]
    docs = spark.createDataFrame([(t, rng.choice(["en", None])) for t in texts], "text string, lang string").withColumnRenamed("lang", "l")
    rows = docs.collect()
    docs = spark.createDataFrame(rows, docs.schema).repartition(7)
    want = Counter()
    for text, lang in rows:
        for piece in (text or "").lower().replace(".", "\n").split("\n"):
            words = piece.split()
            for size in range(1, 5):
                for i in range(len(words) - size + 1):
                    want[lang or "und", size, " ".join(words[i : i + size])] += 1
    found, words = frequent_phrases(docs, lang_col="l", threshold=12, longest=4, slots=slots)
    assert {tuple(r) for r in found.collect()} == {(*key, n) for key, n in want.items() if n >= 12}
    assert dict(map(tuple, words.collect())) == {
        lang: sum(n for (of, size, _), n in want.items() if of == lang and size == 1) for lang in ("en", "und")
    }


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, phrase string, shard int")
    assert collocations(docs).collect() == []


@pytest.mark.parametrize("langs", [["", "en"], [""]])
def test_an_empty_language_is_one_of_its_own(spark, langs):
    docs = spark.createDataFrame([("a b c.", lang) for lang in langs] * 12, "text string, lang string").repartition(5)
    found, words = frequent_phrases(docs, threshold=12)
    phrases = ["a", "b", "c", "a b", "b c", "a b c"]
    assert {tuple(r) for r in found.collect()} == {(lang, len(p.split()), p, 12) for lang in langs for p in phrases}
    assert dict(map(tuple, words.collect())) == dict.fromkeys(langs, 36)


def test_many_phrases_are_spelled_out_in_small_batches():
    size = 150_000
    text = pa.array([" ".join(f"w{i}" for i in range(size))], pa.large_string())
    since = np.ones(1 << 10, np.uint8)
    total, *found = count_phrases(possible_phrases(text, pa.array(["en"]), since, longest=2), since, longest=2)
    assert total.to_pylist() == [{"lang": "en", "words": 0, "phrase": "", "n": size}]
    assert max(len(batch) for batch in found) <= 1 << 16
    rows = pa.Table.from_batches(found).to_pydict()
    pairs = [f"w{i} w{i + 1}" for i in range(size - 1)]
    assert rows["phrase"] == [f"w{i}" for i in range(size)] + pairs
    assert set(rows["n"]) == {1}


@pytest.mark.parametrize("most", [1 << 19, 40, 3])
def test_a_task_sends_a_phrase_once_for_all_its_slices(most):
    since = np.ones(1 << 10, np.uint8)
    texts = ["a b a b", "b a\nc", *(f"a b x{i}" for i in range(30))]
    slices = [list(count_phrases(possible_phrases(pa.array([t], pa.large_string()), pa.array(["en"]), since, 2), since, 2)) for t in texts]
    batches = [batch for some in slices for batch in some]
    want, got = Counter(), Counter()
    for row in (row for batch in batches for row in batch.to_pylist()):
        want[row["lang"], row["words"], row["phrase"]] += row["n"]
    sent = [row for batch in add_up(iter(batches), most) for row in batch.to_pylist()]
    for row in sent:
        got[row["lang"], row["words"], row["phrase"]] += row["n"]
    assert got == want
    if most > len(want):
        assert len(sent) == len(want)
