"""Resample a corpus to match target domain weights, using soft domain assignments.

A document with ``t`` tokens, domain probabilities ``p`` and sampling rate ``r`` contributes an
expected ``r * t * p`` tokens to the domains. Rates start uniform, and projected gradient descent on
the squared error of the domain totals adjusts them only as far as the targets require.

Each step updates a rate by the dot product of ``p`` and one corpus-wide gradient. The gradients
therefore determine all rates, each step is one aggregation, and applying the rates needs no join.
"""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_repeat,
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    get,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from hazelake.llm.corpus import (
    read_documents,
    read_labels,
    unique_column_name,
    configure_arrow_batch_size,
)
from hazelake.llm.domains import DomainClassifier, to_matrix, train_classifier
from hazelake.llm.text import sanitise_text, words
from hazelake.sources.storage import materialize

log = logging.getLogger(__name__)

# Target token shares. High-quality text is grouped by language; all low-quality text is one domain.
LOW_QUALITY = "low_quality"
OTHER_LANGUAGES = "other"
TARGET_WEIGHTS = {
    "en": 0.46,
    "de": 0.18,
    "fr": 0.18,
    "es": 0.15,
    OTHER_LANGUAGES: 0.02,
    LOW_QUALITY: 0.01,
}

# Upsampling text beyond this rate has diminishing returns for training.
MAX_RATE = 4.0

TOLERANCE = 1e-3
MAX_STEPS = 60


@dataclass(frozen=True)
class SamplingRates:
    """Maps domain posteriors to sampling rates by replaying gradient steps from an initial rate."""

    start: float
    ceiling: float
    gradients: tuple[np.ndarray, ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for step, gradient in enumerate(self.gradients):
            updated = (
                _apply_nesterov_momentum(rates, prev_rates, step)
                - posteriors @ gradient
            )
            rates, prev_rates = updated.clip(0, self.ceiling), rates
        return rates


def _apply_nesterov_momentum(
    current: np.ndarray, previous: np.ndarray, step: int
) -> np.ndarray:
    """Apply Nesterov momentum. The update is linear, so it works for both rates and totals."""
    return current + max(step - 1, 0) / (step + 2) * (current - previous)


def expected_tokens_by_domain(
    memberships: DataFrame,
    rates: SamplingRates,
    n_domains: int,
    likeliest_only: bool = False,
) -> np.ndarray:
    """Return the expected token count per domain from the ``tokens`` and ``posterior`` columns.

    With ``likeliest_only``, each row contributes only to its most probable domain.
    """

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            posteriors = to_matrix(batch["posterior"], n_domains)
            tokens = rates.of(posteriors) * batch["tokens"].to_numpy()
            if likeliest_only:
                posteriors = posteriors * (
                    posteriors == posteriors.max(axis=1, keepdims=True)
                )
            expected = tokens @ posteriors
            yield pa.record_batch({"domain": np.arange(n_domains), "tokens": expected})

    partial_sums = memberships.select("tokens", "posterior").mapInArrow(
        sum_batches, "domain long, tokens double"
    )
    totals = dict(partial_sums.groupBy("domain").sum("tokens").collect())
    return np.array([totals.get(domain, 0.0) for domain in range(n_domains)])


def fit_sampling_rates(
    memberships: DataFrame,
    weights: np.ndarray,
    size: float = 1.0,
    max_rate: float = MAX_RATE,
    tolerance: float = TOLERANCE,
    max_steps: int = MAX_STEPS,
) -> SamplingRates:
    """Fit rates in ``[0, max_rate]`` that match ``weights`` at ``size`` times the input tokens.

    If ``max_rate`` keeps a domain below its target, weights take priority over size: the mixture
    shrinks to what each domain can supply from the documents for which it is the most probable.
    Targets that a smaller mixture would also miss, such as for a domain with no documents, are
    approximated as closely as possible. Both cases log a warning. If there are no tokens or no
    positive weights, the rates stay uniform.
    """
    baseline = expected_tokens_by_domain(
        memberships, SamplingRates(1.0, max_rate), len(weights)
    )
    if not baseline.sum() or not weights.sum():
        log.warning(
            "no tokens in a domain with a positive weight: all documents get the same rate"
        )
        return SamplingRates(min(size, max_rate), max_rate)
    unit_targets = baseline.sum() * weights / weights.sum()

    def fit_for_size(size: float) -> _FitResult:
        uniform_rates = SamplingRates(min(size, max_rate), max_rate)
        return _run_gradient_descent(
            memberships,
            uniform_rates,
            baseline,
            size * unit_targets,
            tolerance,
            max_steps,
        )

    fit = fit_for_size(size)
    if not fit.holds(tolerance):
        max_tokens = expected_tokens_by_domain(
            memberships,
            SamplingRates(max_rate, max_rate),
            len(weights),
            likeliest_only=True,
        )
        is_active = (weights > 0) & (max_tokens > 0)
        feasible_size = (max_tokens[is_active] / unit_targets[is_active]).min(
            initial=size
        )
        if feasible_size < size:
            reduced_fit = fit_for_size(feasible_size)
            domain_mask = is_active | (weights == 0)
            if reduced_fit.miss(domain_mask) < fit.miss(domain_mask) / 2:
                log.warning(
                    "the mixture shrinks from size %g to %g for its weights",
                    size,
                    feasible_size,
                )
                fit = reduced_fit
    if not fit.holds(tolerance):
        totals = fit.totals.round()
        targets = fit.wanted.round()
        log.warning("the domains get %s tokens instead of %s", totals, targets)
    return fit.rates


@dataclass(frozen=True)
class _FitResult:
    """Fitted rates with the resulting and target token counts per domain."""

    rates: SamplingRates
    totals: np.ndarray
    wanted: np.ndarray

    def holds(self, tolerance: float) -> bool:
        return (
            abs(self.totals - self.wanted)
            <= _absolute_tolerance(self.wanted, self.wanted, tolerance)
        ).all()

    def miss(self, domain_mask: np.ndarray) -> float:
        """Return the selected domains' max error, relative to each target (or the total if 0)."""
        scale = np.where(self.wanted > 0, self.wanted, self.wanted.sum())
        return (abs(self.totals - self.wanted) / scale)[domain_mask].max()


def _absolute_tolerance(
    targets: np.ndarray, requested: np.ndarray, tolerance: float
) -> np.ndarray:
    return tolerance * np.maximum(targets, tolerance * requested.sum())


def _run_gradient_descent(
    memberships: DataFrame,
    rates: SamplingRates,
    baseline: np.ndarray,
    requested: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> _FitResult:
    """Run projected gradient descent from uniform rates towards the ``requested`` token counts.

    Each squared error is normalised by its domain's ``baseline`` token count, so small domains
    converge as fast as large ones and a step size of 1 is stable.
    """
    targets = np.minimum(requested, rates.ceiling * baseline)
    atol = _absolute_tolerance(targets, requested, tolerance)
    totals = prev_totals = rates.start * baseline
    for step in range(max_steps):
        has_stalled = step > 1 and (abs(totals - prev_totals) <= atol / 100).all()
        if has_stalled or (abs(totals - targets) <= atol).all():
            break
        gradient = (
            _apply_nesterov_momentum(totals, prev_totals, step) - targets
        ) / np.maximum(baseline, 1e-12)
        rates = replace(rates, gradients=(*rates.gradients, gradient))
        totals, prev_totals = (
            expected_tokens_by_domain(memberships, rates, len(requested)),
            totals,
        )
    return _FitResult(rates, totals, requested)


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture with per-row ``doc_id``, ``tokens``, ``posterior`` and random draw ``lot``."""

    classifier: DomainClassifier
    rates: SamplingRates
    memberships: DataFrame
    seed: int

    def plan(self) -> DataFrame:
        """Return the fitted rows with their ``rate`` and the number of ``copies`` ``apply`` emits."""
        rates = self.rates
        n_domains = len(self.classifier.domains)

        def compute_rates(posteriors: pa.Array) -> pa.Array:
            return pa.array(rates.of(to_matrix(posteriors, n_domains)))

        rates_df = self.memberships.withColumn(
            "rate", arrow_udf(compute_rates, "double")("posterior")
        )
        return rates_df.withColumn("copies", _copies(col("rate"), col("lot"))).drop(
            "lot"
        )

    def apply(self, documents: DataFrame) -> DataFrame:
        """Replicate each row by its rate; the fractional part is the probability of an extra copy."""
        rates, classifier = self.rates, self.classifier

        def compute_rates(texts: pa.Array) -> pa.Array:
            return pa.array(rates.of(classifier.predict(texts)))

        copies = _copies(
            arrow_udf(compute_rates, "double")(sanitise_text("text")),
            _deterministic_uniform(self.seed),
        )
        copy_col = unique_column_name(documents, "copy")
        return documents.withColumn(
            copy_col, explode(array_repeat(lit(0), copies))
        ).drop(copy_col)


def _deterministic_uniform(seed: int) -> Column:
    """Hash each document to a uniform value in [0, 1) that is stable across runs and retries."""
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 24) / float(
        1 << 40
    )


def _copies(rate: Column, uniform_draw: Column) -> Column:
    return floor(rate + uniform_draw).cast("int")


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    targets: Mapping[str, float],
    tokens: Column | None = None,
    size: float = 1.0,
    max_rate: float = MAX_RATE,
    seed: int = 0,
) -> Mixture:
    """Fit per-document sampling rates to ``targets``, a mapping from domain to weight.

    ``tokens`` is a row's token count and defaults to its word count; null counts as 0. A domain
    without a target has weight 0, and the weight of a domain unknown to the classifier is
    redistributed. Null text is treated as empty: it has a rate but no tokens. Duplicate rows all
    count, and rows with the same ID (including null) and text are sampled identically. No other
    column is read.
    """
    if any(weight < 0 for weight in targets.values()) or size < 0 or max_rate <= 0:
        raise ValueError(
            "weights and size must not be negative, and max_rate must be positive"
        )
    configure_arrow_batch_size(documents.sparkSession)
    token_count = F.size(words("text")) if tokens is None else coalesce(tokens, lit(0))
    memberships = materialize(
        documents.select(
            "doc_id",
            token_count.cast("long").alias("tokens"),
            classifier.posterior("text").alias("posterior"),
            _deterministic_uniform(seed).alias("lot"),
        ).hint("rebalance")
    )
    weights = np.array([targets.get(domain, 0.0) for domain in classifier.domains])
    return Mixture(
        classifier,
        fit_sampling_rates(memberships, weights, size, max_rate),
        memberships,
        seed,
    )


def fit_language_mixture(documents: DataFrame, labels: DataFrame) -> Mixture:
    """Fit a mixture to ``TARGET_WEIGHTS``, training its classifier on quality-labelled documents."""
    language = when(col("lang").isin(*TARGET_WEIGHTS), col("lang"))
    language = language.when(col("lang").isNotNull(), OTHER_LANGUAGES)
    domain = when(col("quality") == 0, LOW_QUALITY).when(col("quality") == 1, language)
    labelled_df = labels.select("doc_id", "quality").join(
        documents.select("doc_id", "lang"), "doc_id"
    )
    classifier = train_classifier(documents, labelled_df.withColumn("domain", domain))
    return fit_mixture(documents, classifier, TARGET_WEIGHTS)


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted domain, rate and copies from ``fit_language_mixture``."""
    mixture = fit_language_mixture(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )
    domain_names = lit(list(mixture.classifier.domains)).cast("array<string>")
    max_prob = array_max("posterior")
    return mixture.plan().select(
        "doc_id",
        "tokens",
        get(domain_names, array_position("posterior", max_prob).cast("int") - 1).alias(
            "domain"
        ),
        max_prob.alias("probability"),
        "rate",
        "copies",
    )
