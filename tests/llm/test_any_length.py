"""Results that must not depend on how long a text or an item is. All texts and keys are made up."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest

from hrlake.llm.decontaminate import contained_items, drop_contaminated
from hrlake.llm.packing import pack_documents
from hrlake.llm.secret_scan import ALPHABETS, find_secrets
from hrlake.llm.similar_sets import shingle_sets, similar_documents, text_slices


def test_long_white_space_packs_into_the_ids_of_the_library(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode
    texts = ["a" + " " * 2_000_000 + "b", "\n" * 1_200_000, "x y" + " \t" * 20_000 + " z  end"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken").collect()
    for doc_id, text in enumerate(texts):
        ids = np.array([*encode(text, add_special_tokens=False).ids, 0], "<u4")
        mine = sorted((p.start, p.length, p.ids_crc32) for p in pieces if p.doc_id == doc_id)
        assert sum(length for _, length, _ in mine) == len(ids)
        assert all(zlib.crc32(ids[start : start + length].tobytes()) == crc for start, length, crc in mine)


@pytest.mark.parametrize("length", [20, 32, 64, 128, 160, 512, 1600, 4000])
def test_random_keys_are_found_in_every_alphabet(length):
    rng = random.Random(length)
    for letters, _ in ALPHABETS:
        for before, after in (("the private_key is ", " for now"), ("", " is our credential")):
            key = "".join(rng.choices(letters, k=length))
            assert any(s <= len(before) and e >= len(before) + length for _, s, e in find_secrets(before + key + after)), key


def test_words_beside_a_sensitive_word_are_no_keys():
    for text in (
        "the credential for get_user_account_settings and internationalisation",
        "password rules: see configuration/authentication/overview-of-settings",
        "token " + "na" * 400,
    ):
        assert not [s for s in find_secrets(text) if s[0] == "novel"], text


def test_short_items_are_found_in_long_documents(spark):
    filler = " ".join(f"w{i}" for i in range(3000))
    rows = [(1, f"{filler} Capital city, of France! {filler}"), (None, f"{filler} the red planet"), (2, filler), (3, "Paris"), (4, "in Paris"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "capital city of France"), (2, "The red planet"), (3, "Paris")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == {(1, 1), (None, 2), (3, 3)}
    assert {tuple(r) for r in drop_contaminated(docs, items).collect()} == {rows[2], rows[4], rows[5]}


def test_contained_items_equal_brute_force(spark):
    rng = random.Random(11)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.choice([2, 3, 4, 5, 9, 30]))) for _ in range(30)]
    texts = []
    for i in range(120):
        words = " ".join([*rng.choices("abcdefghijkl", k=rng.randrange(40)), rng.choice(passages), *rng.choices("xyz", k=3)]).split()
        if i % 3 == 0:
            words.pop(rng.randrange(len(words)))
        texts.append(" ".join(words))

    def runs(text, n):
        words = text.split()
        return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))}

    want = set()
    for i, item in enumerate(passages):
        n = min(5, len(item.split()))
        for d, text in enumerate(texts):
            if len(runs(item, n) & runs(text, n)) >= 0.8 * len(runs(item, n)) - 1e-9:
                want.add((d, i))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(list(enumerate(passages)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(docs, items).collect()} == want


@pytest.mark.parametrize("percent", [34, 50, 66, 80])
def test_exact_groups_equal_brute_force(spark, percent):
    rng = random.Random(percent)
    texts = [" ".join(rng.choices("abcdef", k=rng.randrange(1, 12))) for _ in range(150)]
    texts += [" ".join([*t.split(), rng.choice("xyz")]) for t in texts[:80]]
    sets = [{tuple(w[i : i + 2]) for i in range(max(1, len(w) - 1))} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= percent * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = similar_documents(docs, percent=percent, words=2, exact=True).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_exact_finds_long_texts_that_differ_first(spark):
    """Pairs of long texts at 67 percent whose common shingles come late in the fixed order of shingles."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    words.sort(key=lambda w: shingle_sets(pd.Series([w]), 1)[0][0])
    own, common = words[:600], words[600:]
    texts = []
    for _ in range(20):
        shared = rng.sample(common, 200)
        texts += [" ".join(rng.sample(own, 50) + shared), " ".join(rng.sample(own, 49) + shared)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_documents(docs, percent=66, words=1).collect()}
    sets = [set(t.split()) for t in texts]
    assert all(100 * len(a & b) >= 66 * len(a | b) for a, b in zip(sets[::2], sets[1::2]))
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_long_batches_are_read_in_small_slices():
    texts = [None, "", *("word " * n for n in (1, 30, 500, 2, 0, 90, 7)), None]
    batch = pd.DataFrame({"doc_id": range(len(texts)), "text": texts})
    slices = list(text_slices(batch, chars=200))
    assert [i for rows in slices for i in rows["doc_id"]] == list(range(len(texts)))
    assert all(sum(len(t or "") for t in rows["text"][1:]) < 200 for rows in slices)
    assert len(list(text_slices(pd.DataFrame({"doc_id": [1, 2], "text": [None, None]})))) == 1
