"""Language mixtures of made-up texts."""

import random

from metricwatch.llm.languages import detect_languages, learn

SYLLABLES = {"aa": ["the", "ing", "and", "er"], "bb": ["ung", "sch", "keit", "der"], "cc": ["ción", "que", "los", "ñar"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


def test_main_language_and_mixtures(spark):
    rng = random.Random(1)
    labelled = spark.createDataFrame([(prose(rng, lang, 40), lang) for lang in SYLLABLES for _ in range(30)] + [("x", None), (None, "aa")],
                                     "text string, lang string")
    model = learn(labelled)
    assert model[0] == ["aa", "bb", "cc"]
    rows = [(i, prose(rng, lang, rng.randrange(3, 60)), lang) for i, lang in enumerate([*SYLLABLES] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, languages string")
    got = {r.doc_id: r.languages for r in detect_languages(docs, model).collect()}
    assert all(got[i][0].lang == lang for i, _, lang in rows)
    odd = [(1, prose(rng, "aa", 60) + " " + prose(rng, "bb", 40)), (2, None), (3, "123 &%"), (4, ""), (None, prose(rng, "cc", 9).upper())]
    got = {r.doc_id: r.languages for r in detect_languages(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()}
    assert [x.lang for x in got[1]] == ["aa", "bb"] and 0.45 < got[1][0].share < 0.75
    assert got[2] == got[3] == got[4] == [] and [x.lang for x in got[None]] == ["cc"]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = learn(spark.createDataFrame([], "text string, lang string"))
    assert detect_languages(docs, model).first().languages == []
    assert detect_languages(docs.limit(0), model).collect() == []
