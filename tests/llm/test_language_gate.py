"""Which texts the language model takes for one of its languages. All texts are made up."""

from __future__ import annotations

import random

from hrlake.llm.language_id import language_predictor, train_language_model
from hrlake.llm.pii import find_personal_data

SYLLABLES = {
    "aa": "ka ta mo ri su ne ko hi".split(),
    "bb": "str and the ing wor ble sh ount".split(),
    "cc": "ción que los ado es mente ñ ar".split(),
    "dd": "szcz owa prz nie ych łó ść ką".split(),
}


def text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_languages_that_were_not_taught_are_rejected(spark):
    rng = random.Random(4)
    for missing in SYLLABLES:
        taught = [lang for lang in SYLLABLES if lang != missing]
        rows = [(text(rng, lang, rng.randrange(3, 60)), lang) for lang in taught for _ in range(150)]
        predict = language_predictor(train_language_model(spark.createDataFrame(rows, "text string, lang string")))
        new = [(text(rng, lang, rng.randrange(8, 80)), lang) for lang in SYLLABLES for _ in range(50)]
        new += [("for (int i = 0; i < n; i++) { sum += values[i]; }", "code"), ("½ ² 7", "none")]
        found = spark.createDataFrame(new, "text string, lang string").select("lang", predict("text").alias("p")).collect()
        known = [r.p for r in found if r.lang in taught]
        assert sum(p.accepted for p in known) >= 0.98 * len(known)
        assert sum(r.p.lang == r.lang for r in found if r.lang in taught) >= 0.98 * len(known)
        assert sum(r.p.accepted for r in found if r.lang == missing) <= 5
        assert [tuple(r.p) for r in found if r.lang == "none"] == [("und", 0.0, False)]


def test_a_number_is_no_host():
    assert find_personal_data("The rate stood at 12.75 and at 3.141 later") == []
    assert [s[:3] for s in find_personal_data("write to jane at example.com today")] == [("email", 9, 28)]
