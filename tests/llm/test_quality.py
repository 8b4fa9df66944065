"""Test quality metrics against a Python reference, quantile sketches and adaptive thresholds."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from hazelake.llm import quality, quantiles
from hazelake.llm.corpus import read_labels
from tests.comparing import assert_same_rows, sorted_tuples
from tests.llm.building import (
    EDGE_CASE_DOCUMENTS,
    assert_no_python_udfs,
    make_documents_df,
    generate_text,
)


def reference_quality_metrics(text):
    words = (text or "").encode().split()
    lines = [line for line in (text or "").encode().split(b"\n") if line.strip()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    return (
        len(words),
        len(b"".join(words).decode()),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 10 or 100 * n_repeat_words > 20 * len(words),
    )


def test_metrics_match_reference_on_random_and_edge_case_rows(spark):
    rng = Random(10)
    parts = [
        "a ",
        "a ",
        "b ",
        "É ",
        "#<",
        "\n",
        "\r\n",
        " \n",
        "\u00a0",
        "\U0001f600 ",
        "a b a b a\n",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for n in range(500)
    ] + EDGE_CASE_DOCUMENTS
    assessed_df = quality.assess_quality(make_documents_df(spark, rows, clashing=True))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert Counter(sorted_tuples(assessed_df, "doc_id", *columns)) == Counter(
        (row[0], *reference_quality_metrics(row[1])) for row in rows
    )
    assert assessed_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_merged_sketches_match_single_sketch_and_meet_error_bound(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    values_df = spark.createDataFrame(
        [(n % 3, float(value)) for n, value in enumerate(values)],
        "part int, value double",
    )
    merged_df = quantiles.merge(quantiles.sketch(values_df, ["part"], col("value")), [])
    assert_same_rows(merged_df, quantiles.sketch(values_df, [], col("value")))
    probabilities = (0.1, 0.25, 0.5, 0.99, 1.0)
    exact = np.quantile(values, probabilities, method="inverted_cdf")
    assert quantiles.quantiles(
        merged_df, [], probabilities
    ).first().quantiles == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_thresholds_adapt_to_language_and_source(spark):
    def generate_code_text(seed):
        return generate_text(seed, 100).replace(" ", " && ")

    def generate_compound_text(seed):
        return re.sub(r" (\S+) (\S+) (\S+)", r" \1\2\3", generate_text(seed, 300))

    rows = [(n, generate_text(n, 100), "en", "web") for n in range(200)]
    rows += [(n, generate_code_text(n), "en", None) for n in range(200, 240)]
    rows += [(n, generate_compound_text(n), None, "web") for n in range(240, 280)]
    # Each of these outliers would be typical in another group. The source of the last two has
    # too few documents for its own thresholds.
    rows += [
        (-1, generate_code_text(1), "en", "web"),
        (-2, generate_compound_text(2), "en", "web"),
        (-3, generate_text(3, 100), None, "web"),
    ]
    rows += [
        (-4, generate_code_text(4), "en", "tiny"),
        (-5, generate_text(5, 100).upper(), "en", "tiny"),
    ]
    documents_df = make_documents_df(spark, rows, clashing=True)
    dropped = quality.assess_quality(documents_df).filter("NOT kept").collect()
    assert {row.doc_id: row.broken[-1] for row in dropped} == {
        -1: "non_letters",
        -2: "word_length",
        -3: "word_length",
        -4: "non_letters",
        -5: "capitals",
    }
    assert_same_rows(
        quality.drop_low_quality(documents_df), documents_df.filter("doc_id >= 0")
    )


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, medium_dir):
    verdicts_df = quality.quality_verdicts(spark, medium_dir)
    assert_no_python_udfs(verdicts_df)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_labels(spark, medium_dir), "doc_id"
    )
    pass_rates = dict(
        sorted_tuples(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.05


def test_handles_empty_input(spark):
    assert quality.assess_quality(make_documents_df(spark, [])).collect() == []
    assert quality.drop_low_quality(make_documents_df(spark, [])).collect() == []
