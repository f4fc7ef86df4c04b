"""Licence scans against a plain search of made-up texts."""

import random

from metricwatch.llm.license_scan import scan_licenses, split_words
from metricwatch.llm.license_texts import PHRASES, TEMPLATES


def expected_places(text):
    words = split_words(text or "")
    found = []
    for phrase, label in PHRASES.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(found)


def test_places_and_notices(spark):
    rng = random.Random(5)
    filler = ["the", "of", "Mit", "License", "is", "apache", "public", "general", "Élan", "x9"]
    prose = lambda n: " ".join(rng.choice(filler) for _ in range(n))
    rows = [(i, prose(rng.randrange(60))) for i in range(200)]
    wanted = {}
    for i, (label, _, text) in enumerate(TEMPLATES[:7]):
        wanted[300 + i] = label
        rows.append((300 + i, prose(30) + "\n" + text.replace(" ", "\n * ", 3) + " " + prose(20)))
    rows += [(400, None), (401, ""), (402, "MIT-License, GENERAL public license"), (None, "mit license"), (403, "apache"), (404, "license")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n_words", "2 AS score", "3 AS id")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        r = got[doc_id]
        assert (r.n_words, [tuple(x) for x in r.places]) == expected_places(text)
        assert 0 <= r.score <= 1 and set(r.labels) == {x.label for x in r.places} | ({r.notice} if r.notice else set())
    assert {i: got[i].notice for i in wanted} == wanted
    assert all(got[i].notice is None for i in (400, 401, 402, None))


def test_every_notice_of_a_document_has_its_label(spark):
    text = {label: text for label, _, text in TEMPLATES}
    rows = [(1, "\n\n".join(text[x] for x in ("bsd", "isc", "mpl-2.0")), "bsd isc mpl-2.0"),
            (2, "Some words.\nLicensed under CC BY-NC 4.0.", "cc-by-nc"), (3, "Text under CC BY 3.0", "cc-by"), (4, "I sent it to you and cc by mail", ""),
            (5, "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.", "cc-by-sa"),
            (6, "See https://creativecommons.org/licenses/by-nc-nd/4.0/ and CC-BY-SA", "cc-by-nc-nd cc-by-sa")]
    rows += [(10 + i, notice, label) for i, (label, _, notice) in enumerate(TEMPLATES) if label.startswith("cc")]
    got = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")).collect()}
    assert got == {i: labels.split() for i, _, labels in rows}


def test_each_wording_is_told_from_its_relatives(spark):
    wordings = [(i, f"Some words before.\n{text}\nAnd after.", label) for i, (label, _, text) in enumerate(TEMPLATES)
                if label in ("lgpl-notice", "agpl-notice", "epl-2.0", "boost-1.0", "zlib", "unlicense")]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame([w[:2] for w in wordings], "doc_id long, text string")).collect()}
    for i, _, label in wordings:
        assert got[i].notice == label and set(got[i].labels) == {label} | {x.label for x in got[i].places}


def test_no_documents(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).collect() == []
