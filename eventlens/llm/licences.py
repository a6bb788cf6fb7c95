"""Licence notices in documents, found by a trained paragraph classifier and confirmed against known notices."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Usual notices by licence family, without those in ``TAGS``.
SENTENCES = {
    "MIT": (
        "MIT License",
        "License: MIT",
        "Released under the MIT License.",
        "Distributed under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache": (
        "Apache License 2.0",
        "License: Apache-2.0",
        "Apache-2.0 licensed",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License, version 3.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "Licensed under the Mozilla Public License, version 1.1.",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "CC BY": (
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY 3.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Licensed under CC BY-SA 3.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC 3.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC0": ("Dedicated to the public domain under CC0 1.0 Universal.",),
    "AGPL": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "EPL": (
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "Unlicense": ("This is free and unencumbered software released into the public domain.", "Released under the Unlicense."),
}
#: Usual SPDX identifiers by licence family.
TAGS = {
    "MIT": ("MIT", "MIT-0"),
    "Apache": ("Apache-2.0", "Apache-1.1"),
    "GPL": tuple(f"GPL-{version}{end}" for version in ("1.0", "2.0", "3.0") for end in ("", "-only", "-or-later")),
    "LGPL": tuple(f"LGPL-{version}{end}" for version in ("2.0", "2.1", "3.0") for end in ("", "-only", "-or-later")),
    "BSD": ("BSD-3-Clause", "BSD-2-Clause", "BSD-4-Clause", "0BSD"),
    "MPL": ("MPL-2.0", "MPL-1.1", "MPL-1.0", "MPL-2.0-no-copyleft-exception"),
    "CC BY": tuple(f"CC-BY-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    "CC BY-SA": tuple(f"CC-BY-SA-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    "CC BY-NC": tuple(f"CC-BY-NC-{version}" for version in ("1.0", "2.0", "2.5", "3.0", "4.0")),
    "CC0": ("CC0-1.0",),
    "AGPL": tuple(f"AGPL-{version}{end}" for version in ("1.0", "3.0") for end in ("", "-only", "-or-later")),
    "ISC": ("ISC",),
    "EPL": ("EPL-1.0", "EPL-2.0"),
    "Unlicense": ("Unlicense",),
}
TAG = "SPDX-License-Identifier:"
NOTICES = {family: (*known, *(f"{TAG} {tag}" for tag in TAGS[family])) for family, known in SENTENCES.items()}
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]
#: What may surround a notice in its paragraph; each notice is trained on with each of them.
SURROUNDINGS = ("{}", "Copyright 2020 the authors. {}", "{} All rights reserved.", "{} See the file for details.", "Note: {}")
BUCKETS = 1 << 14
#: Words of the longest notice. Wrapped sentences are read in windows of twice as many, so each notice lies whole in one of them.
LONGEST = max(len(notice.split()) for known in NOTICES.values() for notice in known)


def words_of(text: Column) -> Column:
    """The words of a text: lower case, hyphens and dots inside words stay."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[-.][\p{L}\p{N}]+)*"), F.lit(0))


def terms(text: Column) -> Column:
    """The words and the pairs of neighbouring words of a paragraph."""
    words = words_of(text)
    return F.concat(words, pairs(words))


def pairs(words: Column) -> Column:
    following = F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1)))
    return F.filter(F.zip_with(words, following, lambda a, b: F.concat(a, F.lit(" "), b)), lambda pair: pair.isNotNull())


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _sentences(lines: Column) -> Column:
    """First and last position of the ``lines`` that belong together: one goes on in the next if it doesn't end a sentence and both hold words."""
    # Only the end of a line is searched, so that long runs of punctuation take no longer.
    ended = F.transform(lines, lambda line: F.substring(line, -16, 16).rlike(r"[.!?…。][^\p{L}\p{N}]*$"))
    empty = F.transform(lines, lambda line: ~line.rlike(r"[\p{L}\p{N}]"))
    following = F.concat(F.slice(empty, F.lit(2), F.size(lines)), F.array(F.lit(True)))
    places = F.sequence(F.lit(0), F.size(lines) - 1)

    def between(last: Column) -> Column:
        """``last`` tells of each line whether it is the last one of its sentence."""
        starts = F.filter(places, lambda k: (k == 0) | F.get(last, k - 1))
        return F.zip_with(starts, F.filter(places, lambda k: F.get(last, k)), lambda a, b: F.struct(a.alias("first"), b.alias("last")))

    return _once(F.zip_with(F.zip_with(ended, empty, lambda a, b: a | b), following, lambda a, b: a | b), between)


def _windows(text: Column) -> Column:
    """The words of ``text`` in overlapping windows."""
    cut = lambda words: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.size(words) - LONGEST - 1), F.lit(LONGEST)),
        lambda k: F.array_join(F.slice(words, k + 1, F.lit(2 * LONGEST)), " "),
    )
    return _once(words_of(text), cut)


def _choices(line: Column) -> Column:
    """A tag that names several licences, as one tag for each; any other line as it is."""
    each = F.transform(F.split(F.regexp_replace(F.substring_index(line, TAG, -1), r"[()]", " "), r" (?:OR|AND|WITH) "), lambda name: F.concat(F.lit(TAG), name))
    return F.when(line.contains(TAG), each).otherwise(F.array(line))


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The lines of every text that hold anything, and besides them the sentences that are wrapped over several lines.

    Returns ``row`` (a number for each row of ``docs``), ``id``, ``sentence`` (the number of its first line, from 0, empty ones counted),
    ``paragraph`` (the line's number), ``joined`` (whether this is a wrapped sentence, or a window of a long one) and ``text``.
    """

    def pieces(lines: Column) -> Column:
        piece = lambda first, number, joined, text: F.struct(
            first.alias("sentence"), number.alias("paragraph"), F.lit(joined).alias("joined"), text.alias("text")
        )

        def of_sentence(at: Column) -> Column:
            own = F.slice(lines, at["first"] + 1, at["last"] - at["first"] + 1)
            windows = F.transform(_windows(F.array_join(own, " ")), lambda text: piece(at["first"], at["first"], True, text))
            single = F.flatten(F.transform(own, lambda line, k: F.transform(_choices(line), lambda text: piece(at["first"], at["first"] + k, False, text))))
            return F.when(at["last"] > at["first"], F.concat(single, windows)).otherwise(single)

        return F.flatten(F.transform(_sentences(lines), of_sentence))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return rows.select("row", "id", F.inline(_once(F.split("text", r"\R"), pieces))).where(F.trim("text") != "")


def train(spark: SparkSession, ordinary: DataFrame, sample: int = 4000) -> tuple[LogisticRegressionModel, float]:
    """Fit the classifier, and calibrate the probability from which a family is believed.

    ``ordinary`` holds paragraphs that carry no notice. Of ``sample`` of them at most, half teach the
    unknown class; the other half sets the threshold, above all their probabilities of any licence.
    """
    rows = [(FAMILIES.index(family), form.format(notice)) for family, known in NOTICES.items() for notice in known for form in SURROUNDINGS]
    known = spark.createDataFrame(rows, "label int, text string").withColumn("weight", F.lit(sample / 2 / len(rows)))
    ordinary = ordinary.orderBy(F.xxhash64("id", "paragraph"), "text").limit(sample).select(F.lit(0).alias("label"), "text", F.lit(1.0).alias("weight"))
    half = F.pmod(F.xxhash64("text", F.lit(1)), F.lit(2)) == 0
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="terms", outputCol="features")
    prepared = hashed.transform(known.union(ordinary).coalesce(2).withColumn("terms", terms(F.col("text")))).cache()
    learner = LogisticRegression(family="multinomial", weightCol="weight", regParam=0.001, maxIter=40)
    model = learner.fit(prepared.where((F.col("label") > 0) | half))
    doubt = 1 - vector_to_array("probability")[0]
    highest = model.transform(prepared.where((F.col("label") == 0) & ~half)).agg(F.max(doubt)).first()[0]
    prepared.unpersist()
    return model, min(0.95, max(0.5, highest or 0.0))


def _known_terms(spark: SparkSession) -> dict[str, list[list[str]]]:
    """The different terms of each notice, by family."""
    rows = spark.createDataFrame([(family, notice) for family, notices in NOTICES.items() for notice in notices], "family string, notice string")
    known: dict[str, list[list[str]]] = {}
    for family, found in rows.select("family", F.array_distinct(terms(F.col("notice")))).collect():
        known.setdefault(family, []).append(found)
    return known


def _likeness(found: Column, family: Column, known: dict[str, list[list[str]]]) -> Column:
    """The largest share of a notice of ``family`` whose terms are among ``found``."""
    by_family = F.create_map(*chain(*((F.lit(name), F.lit(notices)) for name, notices in known.items())))
    return F.array_max(F.transform(by_family[family], lambda notice: F.size(F.array_intersect(found, notice)) / F.size(notice)))


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 4000, least: float = 0.7) -> DataFrame:
    """Paragraphs that state a licence.

    Returns, for each: the document's id, ``paragraph`` (line number from 0), ``family``, ``probability`` and ``likeness`` (the
    share of the closest known notice that it repeats, ``least`` at least). Paragraphs are lines, and sentences wrapped over several
    lines: these are reported by their first line, unless one of their lines states the same family by itself. Other columns are
    not used; texts that are null or empty have none, and repeated rows are reported each.

    A logistic regression on hashed words and word pairs names the family; paragraphs under the calibrated probability are of unknown
    kind and left out. What it names is kept only if the comparison with that family's notices confirms it. The
    unknown class learns from ``sample`` paragraphs at most, of about four times as many documents; all paragraphs are classified.
    """
    pieces = paragraphs(docs, id_col, text_col)
    # Few documents are asked for examples, so that no task has to sort those of all.
    lot, lots = F.pmod(F.xxhash64(id_col, text_col), F.lit(1_000_000)), 4_000_000 * sample // max(1, docs.count())
    examples = paragraphs(docs.where(lot <= lots), id_col, text_col)
    # Paragraphs with such words may hold notices, so they don't teach the unknown class.
    marked = F.col("text").rlike("(?i)" + "|".join(("licen[sc]e", "permission", "redistribut", "software", "source code", "public domain")))
    model, threshold = train(docs.sparkSession, examples.where(~marked & ~F.col("joined")), sample)
    hashed = HashingTF(numFeatures=BUCKETS, binary=True, inputCol="terms", outputCol="features")
    # What surrounds a notice in a wrapped sentence would outweigh it, so only terms that notices use are looked at there.
    known = _known_terms(docs.sparkSession)
    used = F.lit(sorted({term for notices in known.values() for notice in notices for term in notice}))
    found = _once(terms(F.col("text")), lambda own: F.when(F.col("joined"), F.array_intersect(own, used)).otherwise(own))
    scored = model.transform(hashed.transform(pieces.withColumn("terms", found)))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("prediction").cast("int") + 1)
    scored = scored.where("prediction > 0").select(
        *("row", "id", "sentence", "paragraph", "joined", "terms"),
        family.alias("family"),
        F.element_at(vector_to_array("probability"), F.col("prediction").cast("int") + 1).alias("probability"),
    )
    scored = scored.where(F.col("probability") >= threshold).withColumn("likeness", _likeness(F.col("terms"), F.col("family"), known))
    hit = F.struct("likeness", "probability", "paragraph")
    stated = scored.where(F.col("likeness") >= least).groupBy("row", "sentence", "family").agg(
        F.first("id").alias("id"), F.collect_list(F.when(~F.col("joined"), hit)).alias("lines"), F.max(F.when(F.col("joined"), hit)).alias("whole")
    )
    stated = stated.select("id", "family", F.inline(F.when(F.size("lines") > 0, F.col("lines")).otherwise(F.array("whole"))))
    return stated.select(F.col("id").alias(id_col), "paragraph", "family", "probability", "likeness")
