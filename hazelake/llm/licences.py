"""Detect licences by the digest of their normalised text.

Copies of a licence differ in case, punctuation, line breaks, list markers, copyright lines and
spelling. After normalisation, a text matches a known licence if and only if their digests are
equal, which takes one hash join. Most documents only contain a notice, so each paragraph and line
is looked up as well as the full text. Reworded notices and those inside a longer line are missed.
"""

from collections.abc import Iterator
from functools import reduce
from importlib.resources import files
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_union,
    col,
    collect_set,
    concat_ws,
    explode_outer,
    lit,
    lower,
    max_by,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    transform,
)

from hazelake.llm.corpus import broadcast_if_small, read_documents
from hazelake.llm.text import bind, sanitise_text

# Licence categories, from least to most restrictive.
TERMS = ("permissive", "share-alike", "non-commercial", "reserved")

# Maps each SPDX identifier to its terms and aliases. The licence_texts directory contains the full
# text of the short licences and the standard header of some long ones.
LICENCES = {
    "0BSD": ("permissive", "BSD Zero Clause License"),
    "Apache-2.0": ("permissive", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("permissive", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "New BSD License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC0-1.0": ("permissive", "CC0", "CC0 1.0 Universal"),
    "ISC": ("permissive",),
    "MIT": ("permissive", "MIT License (MIT)"),
    "AGPL-3.0": (
        "share-alike",
        "AGPLv3",
        "GNU Affero General Public License, version 3",
    ),
    "CC-BY-SA-4.0": (
        "share-alike",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "GPL-2.0": ("share-alike", "GPLv2", "GNU General Public License, version 2"),
    "GPL-3.0": ("share-alike", "GPLv3", "GNU General Public License, version 3"),
    "LGPL-3.0": (
        "share-alike",
        "LGPLv3",
        "GNU Lesser General Public License, version 3",
    ),
    "MPL-2.0": ("share-alike", "Mozilla Public License 2.0"),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
}

# Notices are the Cartesian product of these phrases, followed by a licence name.
NOTICE_WORDING = (
    ("", "This work is", "This project is", "This software is", "This file is"),
    ("licensed under", "released under", "distributed under", "available under"),
    ("", "the", "a"),
)

# Maps regex patterns for equivalent spellings to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "https:": "http:",
    "licenc": "licens",
    "dgement": "dgment",
    "whilst": "while",
    r"programme(?=s?\b)": "program",
    r"our(?<=favour|labour|behaviour)": "or",
    r"is(?=[aei])(?<=authoris|organis|realis|recognis|utilis)": "iz",
    r"copyright(\W+)owner": "copyright$1holder",
}

_LINE_PREFIX = r"^[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_LINE = (
    r"(?:copyright *+(?:\(c\)|[©\[<0-9])|\(c\) *+[0-9]{4}|©).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]"
_ALL_RIGHTS_RESERVED = "all rights reserved"


def normalise_lines(text: Column | str) -> Column:
    """Reduce each line to lowercase alphanumerics with canonical spelling and no list markers."""
    lowered = lower(sanitise_text(text))
    stripped = regexp_replace(
        lowered, f"(?md){_LINE_PREFIX}(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})", ""
    )
    normalised = reduce(
        lambda acc, rule: regexp_replace(acc, *rule),
        EQUIVALENT_SPELLINGS.items(),
        stripped,
    )
    return regexp_replace(replace(normalised, lit(" ")), r"[^a-z\n\p{L}\p{N}]++", "")


def _digest(lines: Column) -> Column:
    return sha2(replace(lines, lit("\n")), 256)


def _iter_licence_notices() -> Iterator[tuple[str, str, str]]:
    yield "LicenseRef-All-Rights-Reserved", "reserved", _ALL_RIGHTS_RESERVED
    for licence, (terms, *aliases) in LICENCES.items():
        names = [licence, f"{licence} License", *aliases]
        texts = [f"SPDX-License-Identifier: {licence}", f"License: {licence}"]
        texts += map(" ".join, product(*NOTICE_WORDING, names))
        file = files(__package__) / "licence_texts" / f"{licence}.txt"
        if file.is_file():
            body = file.read_text(encoding="utf-8")
            titles = ["", *map(" ".join, product(("", "The"), names))]
            texts += [f"{title}\n{body}" for title in titles]
        yield from ((licence, terms, text) for text in texts)


def known_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence``, ``terms`` and ``text`` for each built-in variant. Extend with a union."""
    columns = [pa.array(column) for column in zip(*_iter_licence_notices())]
    return spark.createDataFrame(pa.table(columns, names=["licence", "terms", "text"]))


def scan_licences(documents: DataFrame, licence_texts: DataFrame) -> DataFrame:
    """Return each document's full-text ``digest`` and detected licences.

    ``licences`` is the sorted array of matches, ``terms`` is the strictest of their terms, and
    ``is_licence`` is true if the full text matches a row of ``licence_texts``. Null text is treated
    as empty and matches nothing. Rows are deduplicated by id (including null) and normalised text.
    Other columns are ignored.
    """

    def hash_segments(lines: Column) -> Column:
        segments = array_union(split(lines, "\n"), split(lines, "\n\n"))
        return array_distinct(transform(array_union(array(lines), segments), _digest))

    variants = licence_texts.select(
        "licence", "terms", normalise_lines("text").alias("lines")
    )
    licence_lookup = variants.filter(col("lines").rlike("[^\n]")).select(
        "licence", "terms", _digest(col("lines")).alias("part")
    )
    doc_digests = documents.select(
        "doc_id", bind(hash_segments, normalise_lines("text")).alias("digests")
    )
    segment_digests = doc_digests.select("*", col("digests")[0].alias("digest")).select(
        "doc_id", "digest", explode_outer("digests").alias("part")
    )
    is_full_text = col("part") == col("digest")
    is_match = col("licence").isNotNull()
    strictness = array_position(lit(list(TERMS)), col("terms"))
    return (
        segment_digests.join(broadcast_if_small(licence_lookup), "part", "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id", "digest")
        .agg(
            sort_array(collect_set("licence")).alias("licences"),
            max_by("terms", strictness).alias("terms"),
            F.max(is_full_text & is_match).alias("is_licence"),
        )
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's canonical digest, detected built-in licences and strictest terms."""
    results = scan_licences(read_documents(spark, data_dir), known_licences(spark))
    return results.withColumn("licences", concat_ws(",", "licences"))
