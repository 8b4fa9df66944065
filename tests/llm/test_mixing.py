"""Test sampling rates against target domain shares, and the classifier on held-out texts."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from hazelake.llm import domains, mixing
from tests.comparing import assert_same_rows, sorted_tuples
from tests.llm.building import EDGE_CASE_DOCUMENTS, make_documents_df, generate_text


@pytest.fixture(scope="module")
def corpus(spark):
    languages = ["en"] * 700 + ["de"] * 200 + ["fr"] * 100
    return make_documents_df(
        spark,
        [
            (n, generate_text(n, 20 + n % 60, lang), lang)
            for n, lang in enumerate(languages)
        ],
    )


@pytest.fixture(scope="module")
def classifier(corpus):
    labels_df = corpus.filter("doc_id % 2 = 0").select(
        "doc_id", col("lang").alias("domain")
    )
    return domains.train_classifier(corpus, labels_df, max_examples=300)


def make_soft_memberships(spark):
    rng = np.random.default_rng(7)
    posteriors = rng.dirichlet([1.2, 0.5, 0.3], 2000)
    token_counts = rng.integers(0, 500, 2000)
    rows = list(zip(token_counts.tolist(), posteriors.tolist()))
    return (
        spark.createDataFrame(rows, "tokens long, posterior array<double>")
        .coalesce(2)
        .cache(),
        token_counts,
        posteriors,
    )


def test_classifies_held_out_texts_and_splits_posterior_for_mixed_text(
    spark, corpus, classifier
):
    held_out = (
        corpus.filter("doc_id % 2 = 1")
        .select("lang", classifier.posterior("text"))
        .collect()
    )
    assert all(
        classifier.domains[np.argmax(posterior)] == lang for lang, posterior in held_out
    )
    bilingual_df = make_documents_df(
        spark, [(1, f"{generate_text(1, 50, 'de')} {generate_text(1, 50, 'fr')}")]
    )
    german, _, french = bilingual_df.select(classifier.posterior("text")).first()[0]
    assert min(german, french) > 0.15


def test_soft_memberships_reach_targets_with_bounded_rates(spark):
    memberships_df, token_counts, posteriors = make_soft_memberships(spark)
    rates = mixing.fit_sampling_rates(
        memberships_df, np.array([3.0, 4, 3]), size=0.8, max_rate=3
    ).of(posteriors)
    assert rates.min() == 0 and 2.9 < rates.max() <= 3
    assert (rates * token_counts) @ posteriors == pytest.approx(
        0.08 * token_counts.sum() * np.array([3, 4, 3]), rel=mixing.TOLERANCE
    )


def test_unreachable_target_is_approximated_with_a_warning(spark, caplog):
    memberships_df, _, posteriors = make_soft_memberships(spark)
    rates = mixing.fit_sampling_rates(
        memberships_df, np.array([0.0, 0, 1]), max_rate=2, max_steps=5
    ).of(posteriors)
    assert (rates[posteriors[:, 2] > 0.8] == 2).all() and (
        rates[posteriors[:, 2] < 0.01] == 0
    ).all()
    assert "instead of" in caplog.text


def compute_fitted_totals(spark, token_counts, posteriors, weights):
    rows = list(zip(token_counts, posteriors.tolist()))
    memberships_df = spark.createDataFrame(rows, "tokens long, posterior array<double>")
    rates = mixing.fit_sampling_rates(
        memberships_df.coalesce(1).cache(), np.array(weights)
    ).of(posteriors)
    assert rates.max() <= mixing.MAX_RATE
    return (rates * token_counts) @ posteriors


@pytest.mark.parametrize("doubt", [0.0, 0.003])
def test_mixture_shrinks_to_preserve_share_of_rare_domain(spark, caplog, doubt):
    posteriors = np.eye(3) * (1 - 3 * doubt) + doubt
    totals = compute_fitted_totals(
        spark, [7000, 2800, 200], posteriors, [0.5, 0.35, 0.15]
    )
    assert totals / totals.sum() == pytest.approx(
        [0.5, 0.35, 0.15], rel=2 * mixing.TOLERANCE
    )
    assert totals.sum() == pytest.approx(mixing.MAX_RATE * 200 / 0.15, rel=0.01)
    assert "shrinks" in caplog.text and "instead of" not in caplog.text


def test_domain_without_documents_does_not_empty_the_mixture(spark, caplog):
    posteriors = np.array([[1 - 1e-6, 0, 1e-6], [0, 1 - 1e-6, 1e-6]])
    totals = compute_fitted_totals(spark, [7000, 3000], posteriors, [0.5, 0.48, 0.02])
    assert totals[:2] == pytest.approx([5000, 4800], rel=mixing.TOLERANCE)
    assert "instead of" in caplog.text


def test_mixed_corpus_matches_planned_copies_and_target_shares(corpus, classifier):
    mixture = mixing.fit_mixture(corpus, classifier, {"de": 1, "en": 1, "unknown": 5})
    mixed_rows = sorted_tuples(mixture.apply(corpus), "doc_id", "lang", "text")
    assert Counter(row[0] for row in mixed_rows) == Counter(
        dict(sorted_tuples(mixture.plan(), "doc_id", "copies"))
    )
    word_counts = Counter(lang for _, lang, text in mixed_rows for _ in text.split())
    assert [
        word_counts[lang] / word_counts.total() for lang in ("de", "en", "fr")
    ] == pytest.approx([0.5, 0.5, 0], abs=0.03)


def test_edge_case_rows_are_upsampled_unchanged(spark, classifier):
    documents_df = make_documents_df(spark, EDGE_CASE_DOCUMENTS, clashing=True)
    mixture = mixing.fit_mixture(documents_df, classifier, {}, size=2)
    assert_same_rows(mixture.apply(documents_df), documents_df.union(documents_df))
    assert dict(sorted_tuples(mixture.plan(), "doc_id", "tokens"))[-1] == 0


@pytest.mark.parametrize("rows", [[], EDGE_CASE_DOCUMENTS], ids=["empty", "odd"])
def test_sampling_rate_defaults_to_one_without_labels(spark, tmp_path, rows):
    make_documents_df(spark, rows, clashing=True).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([(-4, None)], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert sorted_tuples(
        mixing.mixture_rates(spark, str(tmp_path)), "domain", "rate", "copies"
    ) == [(None, 1, 1)] * len(rows)
