"""Tests for digest-based licence detection, which ignores formatting but not wording changes."""

from importlib.resources import files
from textwrap import fill, indent

from hazelake.llm import licences
from tests.comparing import sorted_tuples
from tests.llm.building import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


def text_of(licence):
    return (files("hazelake.llm") / "licence_texts" / f"{licence}.txt").read_text()


def scan_licences(spark, texts, licences_df=None):
    result_df = licences.scan_licences(
        make_documents_df(spark, enumerate(texts)),
        licences_df or licences.known_licences(spark),
    )
    return [
        (row.licences, row.terms, row.is_licence)
        for row in result_df.orderBy("doc_id").collect()
    ]


def test_matching_ignores_formatting_spelling_variants_and_copyright_lines(spark):
    mit, bsd = text_of("MIT"), text_of("BSD-3-Clause")
    variants = [
        mit,
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2031 Made-Up & Sons\r\n\r\n{mit.upper()}",
        indent(f"© Nobody\n{fill(mit, 37)}", " * ").replace(
            "sublicense", "sub-licence"
        ),
        mit.replace('"', "“").replace(" and ", " & "),
    ]
    bulleted = (
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("copyright holder", "copyright\nowner")
    )
    variants.append(f"Copyright 2030, Nobody\nAll rights reserved.\n\n{bulleted}")
    assert scan_licences(spark, variants) == [(["MIT"], "permissive", True)] * 4 + [
        (["BSD-3-Clause"], "permissive", True)
    ]


def test_each_built_in_text_matches_only_its_own_licence(spark):
    names = sorted(
        file.name[:-4] for file in (files("hazelake.llm") / "licence_texts").iterdir()
    )
    assert [matches for matches, _, _ in scan_licences(spark, map(text_of, names))] == [
        [name] for name in names
    ]


def test_different_wording_matches_no_licence(spark):
    texts = [
        text_of("MIT").replace("without restriction", "with restriction"),
        "It was not released under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        "Copyright 2030 Nobody",
    ]
    assert scan_licences(spark, texts) == [([], None, False)] * 4


def test_detects_notices_in_lines_and_paragraphs_and_reports_strictest_terms(spark):
    texts = [
        f"{generate_text(1, 50)}\nReleased under the MIT License.\nLicensed under CC BY-NC 4.0.",
        f"{generate_text(2, 50)}\n\n{text_of('GPL-3.0')}\n{generate_text(3, 9)}",
        f"{generate_text(4, 50)}\nAll rights reserved.",
    ]
    assert scan_licences(spark, texts) == [
        (["CC-BY-NC-4.0", "MIT"], "non-commercial", False),
        (["GPL-3.0"], "share-alike", False),
        (["LicenseRef-All-Rights-Reserved"], "reserved", False),
    ]


def test_supports_custom_licences(spark):
    rows = [
        ("House", "reserved", "Whilst authorised, do us a favour."),
        ("Blank", "reserved", None),
    ]
    licences_df = spark.createDataFrame(
        rows * 2, "licence string, terms string, text string"
    )
    actual = scan_licences(spark, ["while authorized do us a FAVOR", ""], licences_df)
    assert actual == [(["House"], "reserved", True), ([], None, False)]


def test_handles_edge_case_rows_and_empty_input(spark):
    licences_df = licences.known_licences(spark)
    result_df = licences.scan_licences(
        make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True), licences_df
    )
    digests = dict(sorted_tuples(result_df, "doc_id", "digest"))
    assert sorted_tuples(result_df, "terms", "is_licence") == [(None, False)] * len(
        set(EDGE_CASE_DOCUMENTS)
    )
    assert digests[-1] == digests[-2] == digests[-3] != digests[-4]
    assert (
        licences.scan_licences(make_documents_df(spark, []), licences_df).collect()
        == []
    )
