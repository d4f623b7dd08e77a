"""Find license notices in documents.

Texts are cut into overlapping windows of word trigrams. MinHash bands of each
window retrieve templates that share a band with it; then the exact share of a
template's trigrams in that part of the text decides.

A window holds 12 trigrams and starts every 6, so a notice of up to 7 trigrams
lies whole in one. The shortest notices have 3 trigrams, a quarter of a window;
16 bands of one row each retrieve them from random text with a probability of
about 99.9 %, and longer ones more surely. Longer templates are cut into such
windows too and are retrieved by any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW, STEP, BANDS = 12, 6, 16
#: Share of a template's trigrams that a match must hold.
CONTAINED = 0.75

_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CC_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}
_GNU_HEADER = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} License "
               "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
    "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = ' THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE'

#: Notices by which texts commonly state their license, and passages that tell
#: standard license texts and file headers.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", _GNU_HEADER.format("program", "General Public", "3")),
    ("GPL-2.0", _GNU_HEADER.format("program", "General Public", "2")),
    ("LGPL-3.0", _GNU_HEADER.format("library", "Lesser General Public", "3")),
    ("LGPL-2.1", _GNU_HEADER.format("library", "Lesser General Public", "2.1")),
    ("AGPL-3.0", _GNU_HEADER.format("program", "Affero General Public", "3")),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", _BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                     "endorse or promote products derived from this software without specific prior written permission. THIS SOFTWARE IS PROVIDED"),
    ("BSD-2-Clause", _BSD_CONDITIONS + "THIS SOFTWARE IS PROVIDED"),
    ("ISC", _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies." + _ISC_DISCLAIMER),
    ("0BSD", _ISC_GRANT + "." + _ISC_DISCLAIMER),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *((f"CC-{code}-{version}", text) for code, name in _CREATIVE_COMMONS.items() for version, scope in _CC_VERSIONS.items() for text in (
        f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
        f"Licensed under CC {code} {version}.",
        f"License: CC {code} {version}",
        f"https://creativecommons.org/licenses/{code.lower()}/{version}/")),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _trigrams(words: Column) -> Column:
    """Hashes of all runs of three words, in order."""
    spots = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    return F.transform(spots, lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))


def _starts(grams: Column, step: int) -> Column:
    return F.when(F.size(grams) > 0, F.sequence(F.lit(1), F.size(grams), F.lit(step))).otherwise(F.array().cast("array<int>"))


def _band(window: Column, band: int) -> Column:
    """The smallest trigram hash of a window in the order of this band."""
    order = (band * 0x9E3779B97F4A7C15 + 0x1234567) % (1 << 64)
    # As a signed number, so that negative hashes don't come first in every band.
    order -= (order >> 63) << 64
    return F.array_min(F.transform(window, lambda gram: gram.bitwiseXOR(F.lit(order))))


def _with_trigrams(rows: DataFrame, text: Column) -> DataFrame:
    return rows.withColumn("_words", _words(text)).withColumn("_grams", _trigrams(F.col("_words"))).drop("_words")


def find_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License templates that documents contain.

    ``templates`` has ``license`` and ``text``; it is a table of notices, small
    enough to be read by the driver. Returns ``id_col``, ``license``,
    ``contained`` (the largest share of a template's trigrams found in one
    place) and ``place`` (the first word of the first window that matched,
    from 1), one row for each document and license. A license whose words all
    belong to a closer match of another, such as a second version of it, doesn't
    count. Case and punctuation don't matter. Null texts and texts or templates of fewer than three words match
    nothing.
    """
    known = _with_trigrams(templates.select("license", "text"), F.col("text")).where(F.size("_grams") > 0).select(
        "license", F.array_distinct("_grams").alias("template"), F.col("_grams").alias("_all"))
    other = known.select(F.col("license").alias("other"), F.col("template").alias("words"))
    alike = F.size(F.array_intersect("template", "words")) >= CONTAINED * F.size("template")
    rivals = (known.join(other, (F.col("license") != F.col("other")) & alike, "left").groupBy("license", "template", "_all")
              .agg(F.collect_list(F.when(F.col("other").isNotNull(), F.struct("other", "words"))).alias("rivals")))
    cut = rivals.select("license", "template", "rivals", F.explode(_starts(F.col("_all"), 2)).alias("at"), "_all").select(
        "license", "template", "rivals", F.slice("_all", F.col("at"), F.lit(WINDOW)).alias("window"))
    bands = cut.select("license", "template", "rivals", F.posexplode(F.array(*[_band(F.col("window"), b) for b in range(BANDS)]))
                       .alias("band", "key")).dropDuplicates(["license", "template", "band", "key"])
    terms = [row[0] for row in known.select(F.explode("template")).distinct().collect()]
    margin = max(WINDOW, known.agg(F.max(F.size("template"))).first()[0] or 0)

    rows = _with_trigrams(docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("text")), F.col("text"))
    grams = F.col("_grams")
    # Windows without any trigram of a template share no band with one. The others
    # go on with the text around them, so that no row holds a whole text.
    likely = F.filter(_starts(grams, STEP), lambda at: F.exists(F.slice(grams, at, F.lit(WINDOW)), lambda gram: gram.isin(terms)))
    windows = rows.select("_id", F.explode(F.transform(likely, lambda at: F.struct(
        at.alias("at"), F.slice(grams, at, F.lit(WINDOW)).alias("window"), F.least(at, F.lit(margin + 1)).alias("within"),
        F.slice(grams, F.greatest(at - margin, F.lit(1)), F.lit(WINDOW + 2 * margin)).alias("near")))).alias("w")).select("_id", "w.*")
    retrieved = (windows
                 .select("_id", "at", "within", "near", F.posexplode(F.array(*[_band(F.col("window"), b) for b in range(BANDS)])).alias("band", "key"))
                 .join(F.broadcast(bands), ["band", "key"]))

    def held(template: Column) -> Column:
        """The trigrams of a template that the text has within its length of the window."""
        reach = F.greatest(F.size(template), F.lit(WINDOW))
        start = F.greatest(F.col("within") - reach, F.lit(1))
        return F.array_intersect(template, F.slice("near", start, F.col("within") + reach + WINDOW - start))

    def closer(rival: Column) -> Column:
        found = held(rival["words"])
        share = F.size(found) / F.size(rival["words"])
        return ((share >= CONTAINED) & (F.size(F.array_except("hit", found)) == 0)
                & (F.struct(F.size(found), share, rival["other"]) > F.struct(F.size("hit"), F.col("contained"), F.col("license"))))

    matched = (retrieved.withColumn("hit", held(F.col("template")))
               .withColumn("contained", F.size("hit") / F.size("template")).where(F.col("contained") >= CONTAINED))
    return (matched.where(~F.exists("rivals", closer)).groupBy("_id", "license")
            .agg(F.max("contained").alias("contained"), F.min("at").alias("place"))
            .withColumnRenamed("_id", id_col))
