import textwrap

import pytest

from panelcast.llm import licences

# Made-up wordings that are not among the notices.
CASES = [
    ("This file is released under the MIT license, see below.", "MIT"),
    ("NOTE *** Licensed under the Apache License, Version 2.0!!", "Apache"),
    ("This program is licensed under the GNU General Public License, version 3 only.", "GPL"),
    ("Text and pictures are licensed under CC BY-NC 4.0.", "CC-BY-NC"),
    ("Redistribution and use in source and binary forms are permitted provided that the following conditions are met", "BSD"),
    ("Released under GPLv3 or later.", "GPL"),
    ("Veröffentlicht unter der MIT-Lizenz.", "MIT"),
    ("Dieses Werk ist lizenziert unter CC BY 4.0", "CC-BY"),
    ("Ce logiciel est distribué sous licence Apache.", "Apache"),
    ("Publié sous licence MIT.", "MIT"),
    ("This server is licensed under the GNU Affero General Public License, version 3.", "AGPL"),
    ("His pilot license was revoked in the spring.", None),
    ("Permission to land was granted after an hour.", None),
    ("No copyright is claimed on the following list of birds.", None),
]


@pytest.fixture(scope="module")
def classifier(spark, sf_small):
    return licences.fit_classifier(spark.read.parquet(f"{sf_small}/documents.parquet"))


def test_unseen_wordings(spark, classifier):
    rows = [(i, f"A line before.\n{text}\nA line after.", 0) for i, (text, _) in enumerate(CASES)]
    got = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string, row int"), *classifier)
    for r in got.collect():
        family = CASES[r["doc_id"]][1]
        assert [(x["paragraph"], x["family"]) for x in r["licences"]] == ([(1, family)] if family else [])


def test_wrapped_notices_and_titles(spark, classifier):
    texts = [(family, "\n".join(["A line before.", *textwrap.wrap(notice, width), "", "A line after."]))
             for family, own in licences.NOTICES.items() for notice in own for width in (40, 76)]
    texts += [(family, f"# {title}\n\nA line after.") for family, own in licences.TITLES.items() for title in own]
    texts += [(None, "SPDX-License-Identifier: ISC"), (None, "The teacher told us that the MIT License is shorter than most others are.")]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: [x["family"] for x in r["licences"]] for r in licences.scan_licences(docs, *classifier).collect()}
    assert {text: got[i] for i, (_, text) in enumerate(texts)} == {text: [family] if family else [] for family, text in texts}


def test_notice_with_one_word_a_line(spark, classifier):
    """However many lines a notice is wrapped over, blank ones between them, it is found once."""
    notice = licences.NOTICES["MIT"][1]
    text = "A line before.\n\n" + "\n\n".join(notice.split()) + "\nA line after."
    got = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string"), *classifier).first()
    assert [x["family"] for x in got["licences"]] == ["MIT"]


def test_few_false_alarms_on_paragraphs_with_licence_words(spark, classifier):
    """Made-up sentences that were not among the examples."""
    who = ["The city", "Her company", "A judge", "The club", "My uncle", "The ministry", "Our school", "The driver"]
    what = ["was given a license to sell fish", "asked for permission to film", "lost a copyright dispute", "permitted dogs in the park",
            "renewed the hunting license", "pays for a software license every year", "redistributed the land among farmers"]
    texts = [f"{a} {b}." for a in who for b in what]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not [r for r in licences.scan_licences(docs, *classifier).collect() if r["licences"]]


def test_odd_rows(spark, classifier):
    rows = [(1, None), (2, ""), (3, "word " * 100_000 + "\nReleased under the MIT License."), (None, "license"), (3, "x"), (3, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = licences.scan_licences(docs, *classifier).collect()
    assert len(got) == len(rows) and sum(len(r["licences"]) for r in got) == 1
    assert licences.scan_licences(docs.limit(0), *classifier).count() == 0
    assert licences.fit_classifier(docs.limit(0))[1] >= licences.LEAST_PROBABILITY


def test_planted_notices_are_found(spark, sf_small, classifier):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    got = {r["doc_id"]: {x["family"] for x in r["licences"]} for r in licences.scan_licences(docs, *classifier).collect()}
    for r in docs.collect():
        wanted = {f for f, own in licences.NOTICES.items() if any(own[0] in line for line in r["text"].split("\n"))}
        assert got[r["doc_id"]] == wanted
