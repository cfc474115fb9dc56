"""Licence scan: a trained paragraph classifier names the licence family, a template confirms it.

A sparse multinomial logistic regression over word unigrams and bigrams is fitted to excerpts of known
notices and to ordinary paragraphs, the unknown class. Its probability must pass a cut-off calibrated on
held-out unknown paragraphs, and the paragraph must share enough word pairs with a notice of the same family
or be little more than one of its titles. Every line is scored. Licence texts are often wrapped, so neighbouring
lines are also scored together wherever their word pairs could confirm a notice.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import read_corpus, store, unit_hash

# Notices and characteristic sentences of each licence family.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "AGPL": [
        "This work is licensed under the GNU Affero General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 3",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "MPL": [
        "Licensed under the Mozilla Public License, version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
}
# Titles and machine-readable tags, which must occur whole and nearly alone.
TITLES = {
    "Apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache-Lizenz", "licence Apache", "licencia Apache",
               "SPDX-License-Identifier: Apache-2.0"],
    "BSD": ["BSD License", "BSD 2-Clause License", "BSD 3-Clause License", "BSD-Lizenz", "licence BSD", "licencia BSD",
            "SPDX-License-Identifier: BSD-2-Clause", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY": ["Creative Commons Attribution 4.0 International", "lizenziert unter CC BY 4.0", "sous licence CC BY 4.0",
              "bajo licencia CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-NC": ["Creative Commons Attribution-NonCommercial 4.0 International", "lizenziert unter CC BY-NC 4.0",
                 "sous licence CC BY-NC 4.0", "bajo licencia CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-SA": ["Creative Commons Attribution-ShareAlike 4.0 International", "lizenziert unter CC BY-SA 4.0",
                 "sous licence CC BY-SA 4.0", "bajo licencia CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "GPL": ["GNU General Public License", "GPLv2", "GPLv3", "GPL-2.0", "GPL-3.0", "SPDX-License-Identifier: GPL"],
    "AGPL": ["GNU Affero General Public License", "AGPLv3", "AGPL-3.0", "SPDX-License-Identifier: AGPL"],
    "LGPL": ["GNU Lesser General Public License", "LGPLv3", "LGPL-2.1", "LGPL-3.0", "SPDX-License-Identifier: LGPL"],
    "MIT": ["MIT License", "MIT-Lizenz", "licence MIT", "licencia MIT", "SPDX-License-Identifier: MIT"],
    "MPL": ["Mozilla Public License", "MPL-2.0", "SPDX-License-Identifier: MPL-2.0"],
}
# Sentences that use the words of licences without granting one; examples of the unknown class.
OTHER_USES = [
    "She renewed her driving license at the office last week.",
    "The restaurant lost its license to serve alcohol.",
    "You need written permission from the owner to enter the building.",
    "All rights reserved. No part of this book may be copied without permission.",
    "The software update was installed on every computer in the school.",
    "This product comes with a limited warranty of two years.",
    "Copyright law protects authors and their heirs.",
    "A fishing license is free of charge for residents.",
    "The following conditions are met by every candidate.",
    "The general public was invited to the opening of the library.",
    "The foundation published a new version of its report.",
    "Our license agreement with the supplier ends in March.",
]
# Words that licences use; ordinary paragraphs with them are the hardest examples of the unknown class.
TERMS = r"(?i)licen[cs]|lizen[zs]|permission|permitted|redistribut|copyright|creative commons"
FAMILIES = ["unknown", *NOTICES]
FEATURES = 1 << 14
UNKNOWN_PARAGRAPHS = 2000
# A task of the fit takes so many examples: in each of its many passes every task sends all weights' gradients.
EXAMPLES_PER_TASK = 20_000
LEAST_PROBABILITY = 0.4
HIGHEST_CUTOFF = 0.9
LEAST_LIKENESS = 0.6
TITLE_EXAMPLES = 20  # a longer notice gives about as many excerpts
WORDS_BESIDE_TITLE = 5
WORD_PATTERN = r"\p{L}+|\p{N}+"
# No notice has more words, so none reaches over more lines that have words.
NOTICE_WORDS = max(len(n.replace("/", " ").replace("-", " ").replace(".", " ").split()) for own in NOTICES.values() for n in own)


def words_of(text: Column) -> Column:
    """Lower-case words and numbers; a version written onto a name counts as a number of its own."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), F.lit(0))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once although ``use`` reads it inside loops."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def pairs_of(words: Column) -> Column:
    """Neighbouring words, joined."""
    return _once(words, lambda all_words: F.transform(
        F.slice(all_words, 2, F.greatest(F.size(all_words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", F.get(all_words, i), w)))


def _templates(table: dict[str, list[str]]) -> list[list[list[str]]]:
    """Distinct word pairs of every text of ``table``, by family; the same as :func:`pairs_of` makes."""
    def pairs(text: str) -> list[str]:
        words = re.findall(r"[^\W\d_]+|\d+", text.lower())
        return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})

    return [[pairs(text) for text in table[family]] for family in NOTICES]


def _literal(value: list) -> Column:
    return F.array(*map(_literal, value)) if isinstance(value, list) else F.lit(value)


def _features(rows: DataFrame) -> DataFrame:
    grams = rows.withColumn("grams", F.concat("words", pairs_of(F.col("words"))))
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features").transform(grams)


def fit_classifier(docs: DataFrame, text: str = "text") -> tuple[LogisticRegressionModel, float]:
    """Fit the classifier; returns it with the probability that a licence family must reach.

    Examples are every excerpt of at least half a notice, whole titles, and as the unknown class ``OTHER_USES``, the last
    lines of about ``UNKNOWN_PARAGRAPHS`` texts and the lines with licence words of as many texts that have such words,
    except lines that a template confirms. An excerpt of several families teaches the first of them. A quarter of the
    unknown examples is held out; the cut-off lies above their probabilities, but never above ``HIGHEST_CUTOFF``,
    because the templates must confirm what passes it.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame([(FAMILIES.index(f), n) for f, own in NOTICES.items() for n in own], "label int, notice string")
    words = notices.select("label", words_of(F.col("notice")).alias("all"))
    half = F.ceil(F.size("all") / 2).cast("int")
    excerpts = (words.withColumn("length", F.explode(F.sequence(half, F.size("all"))))
                .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("all") - F.col("length") + 1)))
                .groupBy(F.expr("slice(all, start, length)").alias("words")).agg(F.min("label").alias("label")))
    titles = spark.createDataFrame([(FAMILIES.index(f), t) for f, own in TITLES.items() for t in own] * TITLE_EXAMPLES, "label int, title string")
    excerpts = excerpts.unionByName(titles.select("label", words_of(F.col("title")).alias("words")))
    uses = spark.createDataFrame([(0, s) for s in OTHER_USES], "label int, text string").select("label", words_of(F.col("text")).alias("words"))
    termed = F.coalesce(F.col(text).rlike(TERMS), F.lit(False))
    total, with_terms = docs.agg(F.count("*"), F.count_if(termed)).first()
    chance = unit_hash(text, F.lit("licence"))
    last, hard = chance < UNKNOWN_PARAGRAPHS / max(1, total), termed & (chance < UNKNOWN_PARAGRAPHS / max(1, with_terms))
    lines = F.split(text, "\n")
    plain = (docs.where(last | hard).select(last.alias("last"), F.size(lines).alias("n"), F.posexplode(lines).alias("i", "line"))
             .where((F.col("last") & (F.col("i") == F.col("n") - 1)) | F.col("line").rlike(TERMS))
             .select(F.lit(0).alias("label"), words_of(F.col("line")).alias("words")))
    unconfirmed = plain.where(~_may_confirm()(pairs_of(F.col("words"))))
    rows = store(_features(excerpts.unionByName(uses).unionByName(unconfirmed)).select(
        "label", "features", (F.col("label") == 0) & (unit_hash("words") < 0.25)).toDF("label", "features", "held_out"), "examples")
    model = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.5, maxIter=40).fit(
        rows.where("not held_out").coalesce(1 + rows.count() // EXAMPLES_PER_TASK))
    best = F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES)))
    highest = model.transform(rows.where("held_out")).agg(F.max(best)).first()[0]
    return model, max(LEAST_PROBABILITY, min(highest or 0.0, HIGHEST_CUTOFF))


def _may_confirm() -> Callable[[Column], Column]:
    """Test of word pairs: whether they hold a whole title or enough of a notice, of any family."""
    notices, titles = ([own for family in _templates(table) for own in family] for table in (NOTICES, TITLES))
    fewest = math.ceil(LEAST_LIKENESS * min(map(len, notices)))
    in_titles = sorted({pair for own in titles for pair in own})

    def test(pairs: Column) -> Column:
        alike = F.exists(_literal(notices), lambda own: F.size(F.array_intersect(own, pairs)) >= LEAST_LIKENESS * F.size(own))
        titled = F.exists(_literal(titles), lambda own: F.size(F.array_except(own, pairs)) == 0)
        return ((F.size(pairs) >= fewest) & alike) | (F.arrays_overlap(pairs, _literal(in_titles)) & titled)

    return lambda pairs: _once(pairs, test)


def _lines_and_runs(rows: DataFrame) -> DataFrame:
    """Every line with words, and every run of such lines that a template could confirm.

    Adds ``start`` (number among lines with words), ``paragraph`` (number among all lines), ``span`` and ``words``.
    In a run, all lines but the first and the last must fit into the longest notice.
    """
    known = _literal(sorted({pair for table in (NOTICES, TITLES) for family in _templates(table) for own in family for pair in own}))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("paragraph"), words_of(line).alias("words"))),
                     lambda line: F.size(line["words"]) > 0)
    split = rows.select("key", "row", lines.alias("lines"))

    def with_known_pairs(line: Column, i: Column) -> Column:
        following = F.slice(F.coalesce(F.get("lines", i + 1)["words"], F.array().cast("array<string>")), 1, 1)
        return F.array_intersect(pairs_of(F.concat(line["words"], following)), known)

    marked = split.withColumn("known", F.transform("lines", with_known_pairs))
    confirms = _may_confirm()

    def runs(line: Column, i: Column) -> Column:
        def between(n: Column) -> Column:
            return F.aggregate(F.slice("lines", i + 2, n - 2), F.lit(0), lambda size, middle: size + F.size(middle["words"]))

        spans = F.sequence(F.lit(2), F.least(F.lit(NOTICE_WORDS), F.size("lines") - i))
        joined = F.when((F.size(F.get("known", i)) > 0) & (F.size("lines") - i >= 2), F.filter(spans, lambda n: (
            (F.size(F.get("known", i + n - 1)) > 0) & (between(n) <= NOTICE_WORDS) & confirms(F.array_distinct(F.flatten(F.slice("known", i + 1, n)))))))
        return F.transform(F.concat(F.array(F.lit(1)), F.coalesce(joined, F.array().cast("array<int>"))), lambda n: F.struct(
            i.alias("start"), n.alias("span"), line["paragraph"].alias("paragraph"),
            F.flatten(F.transform(F.slice("lines", i + 1, n), lambda part: part["words"])).alias("words")))

    # A text without words keeps one row, whose words are empty.
    found = marked.select("key", "row", F.inline_outer(F.flatten(F.transform("lines", runs))))
    return found.withColumn("words", F.coalesce("words", F.array().cast("array<string>")))


def _without_overlaps(found: Column) -> Column:
    """Of overlapping runs in line order, the one most like a notice, and of equally like ones the shortest."""
    def add(kept, run):
        last = F.try_element_at(kept, F.lit(-1))
        better = F.struct(run["likeness"], -run["span"]) > F.struct(last["likeness"], -last["span"])
        return (F.when(F.coalesce(last["start"] + last["span"] <= run["start"], F.lit(True)), F.concat(kept, F.array(run)))
                .when(better, F.concat(F.slice(kept, 1, F.size(kept) - 1), F.array(run))).otherwise(kept))

    return F.aggregate(found, F.filter(found, lambda _: F.lit(False)), add)


def scan_licences(docs: DataFrame, model: LogisticRegressionModel, cutoff: float, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Licence notices in every text: ``key`` and ``licences``, an array in paragraph order.

    Each entry has the ``paragraph`` number from 0, the ``family``, its ``probability`` and the ``likeness``
    to the nearest notice (share of the notice's word pairs; 1 for a title). Paragraphs are lines; a notice
    wrapped over several has the number of the first. Equally probable families go to the first in ``NOTICES``.
    The array is empty for texts without a confirmed notice, null texts included. There is one row per row of ``docs``.
    """
    rows = docs.select(F.col(key).alias("key"), F.monotonically_increasing_id().alias("row"), F.col(text).alias("text"))
    scored = model.transform(_features(_lines_and_runs(rows))).withColumn("all", vector_to_array("probability")).withColumn(
        "label", F.array_position(F.slice("all", 2, len(FAMILIES)), F.array_max(F.slice("all", 2, len(FAMILIES)))).cast("int"))
    notices, titles = (_literal(_templates(table)) for table in (NOTICES, TITLES))

    def likeness(pairs: Column) -> Column:
        shared = F.transform(F.element_at(notices, F.col("label")), lambda own: F.size(F.array_intersect(own, pairs)) / F.size(own))
        titled = F.exists(F.element_at(titles, F.col("label")), lambda own: (F.size("words") <= F.size(own) + 1 + WORDS_BESIDE_TITLE)
                          & (F.size(F.array_except(own, pairs)) == 0))
        return F.when(titled, 1.0).otherwise(F.array_max(shared))

    probability = F.element_at("all", F.col("label") + 1)
    named = scored.select("key", "row", F.when(probability >= cutoff, F.struct(
        "start", "span", "paragraph", F.element_at(F.array(*map(F.lit, NOTICES)), F.col("label")).alias("family"),
        probability.alias("probability"), _once(pairs_of(F.col("words")), likeness).alias("likeness"))).alias("found"))
    confirmed = F.when(F.col("found.likeness") >= LEAST_LIKENESS, F.col("found"))
    gathered = named.groupBy("row", "key").agg(F.array_sort(F.collect_list(confirmed)).alias("runs"))
    return gathered.select(F.col("key").alias(key), F.transform(
        _without_overlaps(F.col("runs")), lambda run: run.dropFields("start", "span")).alias("licences"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of all documents, with the classifier fitted on the same folder."""
    docs = read_corpus(spark, data_dir, "documents")
    return scan_licences(docs, *fit_classifier(docs))
