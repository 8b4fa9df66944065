"""Toxicity scoring of deobfuscated text.

The model is a logistic regression whose features are cues: words and word prefixes learnt from
labelled texts. Cue weights are non-negative, so friendly words cannot cancel out toxic ones.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    crc32,
    desc,
    explode,
    flatten,
    lit,
    log,
    regexp_count,
    split,
    substring,
    transform,
    when,
)

from hazelake.llm.corpus import (
    sample_labelled_documents,
    read_documents,
    read_labels,
    configure_arrow_batch_size,
)
from hazelake.llm.deobfuscation import Deobfuscator, train_character_model
from hazelake.llm.text import sanitise_text
from hazelake.sources.storage import materialize

THRESHOLD = 0.7

# The classifier is fitted on at most this many labelled documents and cues.
MAX_EXAMPLES = 20_000
MAX_CUES = 5_000

STEM_LENGTHS = (4, 5, 6, 7)

# Feature selection thresholds: a cue's minimum log-likelihood ratio, and its minimum lift
# (frequency in toxic text divided by frequency in non-toxic text).
MIN_EVIDENCE = 6.0
MIN_LIFT = 4.5

# Strength of both the L1 and the L2 penalty (elastic net) on each cue's coefficient.
_PENALTY = 1.0
_CHANCE_FACTOR = 10
_FIT_STEPS = 200


class CueCounter:
    """Counts cues in deobfuscated text. A cue ending in ``*`` matches a prefix of longer words."""

    def __init__(self, cues: Sequence[str]) -> None:
        self._numbers = {cue: cue_id for cue_id, cue in enumerate(cues)}
        self._automaton = Automaton()
        for pattern in {cue.rstrip("*") for cue in cues}:
            self._automaton.add_word(pattern, pattern)
        self._automaton.make_automaton()

    def count(self, text: str) -> Counter:
        """Count the occurrences of each cue, keyed by cue id (its index in the cue list)."""
        matches = (
            f"{pattern}*" if text[end + 1 : end + 2].isalpha() else pattern
            for end, pattern in (self._automaton.iter(text) if self._numbers else ())
            if end < len(pattern) or not text[end - len(pattern)].isalpha()
        )
        return Counter(self._numbers[cue] for cue in matches if cue in self._numbers)


def _cue_strength(counts: np.ndarray, expected_counts: np.ndarray) -> np.ndarray:
    """Log-scale cue counts, discounted by the counts expected in non-toxic text of equal length.

    Repeat occurrences contribute less than the first. Padding a text does not dilute a cue that
    never occurs in non-toxic text.
    """
    return np.log1p(counts / (1 + _CHANCE_FACTOR * expected_counts))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2


@dataclass(frozen=True)
class CueRegression:
    """Model parameters: cue weights, cue frequencies in non-toxic text, length weight and bias."""

    cues: tuple[str, ...]
    weights: np.ndarray
    frequencies: np.ndarray
    length_weight: float = 0.0
    bias: float = 0.0

    def score(self, text: str, counter: CueCounter) -> float:
        cue_counts = counter.count(text)
        n_words = text.count(" ") + 1
        cue_ids = list(cue_counts)
        counts = np.array([*cue_counts.values()])
        cue_margin = self.weights[cue_ids] @ _cue_strength(
            counts, n_words * self.frequencies[cue_ids]
        )
        return _sigmoid(self.bias + cue_margin - self.length_weight * np.log1p(n_words))


@dataclass(frozen=True)
class ToxicityModel:
    """A character model for deobfuscation, paired with a logistic regression for scoring."""

    characters: np.ndarray
    regression: CueRegression

    def score(self, text: Column | str) -> Column:
        """Score text from 0 to 1. Null is scored as an empty text, which has no cues."""

        def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscator = Deobfuscator(self.characters)
            counter = CueCounter(self.regression.cues)
            for texts in batches:
                restored = (deobfuscator.restore(text.as_py()) for text in texts)
                yield pa.array(
                    [self.regression.score(text, counter) for text in restored],
                    "double",
                )

        return arrow_udf(score_batches, "double")(sanitise_text(text))


def deobfuscate(text: Column | str, character_model: np.ndarray) -> Column:
    """Deobfuscate text using a model from ``train_character_model``."""

    def deobfuscate_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(character_model)
        for texts in batches:
            yield pa.array(
                [deobfuscator.restore(text.as_py()) for text in texts], pa.string()
            )

    return arrow_udf(deobfuscate_batches, "string")(sanitise_text(text))


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_cues: int = MAX_CUES,
) -> ToxicityModel:
    """Train the character model on all documents and the classifier on a labelled sample.

    ``labels`` has columns ``doc_id`` and ``toxic`` (0, 1, or null for unlabelled). The sample holds
    at most ``max_examples`` documents and is deduplicated. Unless both classes are present, the
    model has no cues and every text scores 0.5.
    """
    character_model = train_character_model(documents)
    binary_labels = labels.select("doc_id", (col("toxic") == 1).alias("label"))
    sample = sample_labelled_documents(
        documents, binary_labels, max_examples
    ).distinct()
    examples = materialize(
        sample.withColumn("text", deobfuscate("text", character_model))
    )
    cues = _select_candidate_cues(examples, max_cues)
    if not cues:
        return ToxicityModel(
            character_model, CueRegression((), np.zeros(0), np.zeros(0))
        )
    return ToxicityModel(
        character_model,
        _fit_cue_regression(_count_cues(examples, cues).toArrow(), cues),
    )


def _select_candidate_cues(examples: DataFrame, max_cues: int) -> list[str]:
    """Select the words and stems most associated with toxicity, ranked by log-likelihood ratio."""
    toxic_rate = examples.agg(avg(col("label").cast("int"))).first()[0]
    if toxic_rate in (None, 0, 1):
        return []

    def expand_with_stems(word: Column) -> Column:
        stems = (
            when(F.length(word) > length, concat(substring(word, 1, length), lit("*")))
            for length in STEM_LENGTHS
        )
        return array(word, *stems)

    def llr_term(count: Column, base_rate: float) -> Column:
        return coalesce(count * log(count / col("texts") / base_rate), lit(0.0))

    text_words = array_distinct(split("text", r"[^a-z\p{L}]+"))
    cues = explode(array_distinct(flatten(transform(text_words, expand_with_stems))))
    n_toxic = col("toxic")
    n_non_toxic = col("texts") - col("toxic")
    top_cues = (
        examples.select("label", cues.alias("cue"))
        .groupBy("cue")
        .agg(F.count("*").alias("texts"), count_if("label").alias("toxic"))
        .filter((col("cue") != "") & (n_toxic > toxic_rate * col("texts")))
        .withColumn(
            "evidence",
            llr_term(n_toxic, toxic_rate) + llr_term(n_non_toxic, 1 - toxic_rate),
        )
        .filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "cue")
        .limit(max_cues)
    )
    return [row["cue"] for row in top_cues.collect()]


def _count_cues(examples: DataFrame, cues: Sequence[str]) -> DataFrame:
    def count_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = CueCounter(cues)
        list_type = pa.list_(pa.int32())
        for batch in batches:
            cue_counts = [counter.count(text.as_py()) for text in batch["text"]]
            cue_ids = pa.array([list(counts) for counts in cue_counts], list_type)
            occurrences = pa.array(
                [list(counts.values()) for counts in cue_counts], list_type
            )
            yield batch.drop_columns("text").append_column(
                "cues", cue_ids
            ).append_column("counts", occurrences)

    n_words = regexp_count("text", lit(" ")) + 1
    schema = "label boolean, n_words int, cues array<int>, counts array<int>"
    return examples.select("text", "label", n_words.alias("n_words")).mapInArrow(
        count_in_batches, schema
    )


def _fit_cue_regression(examples: pa.Table, cues: Sequence[str]) -> CueRegression:
    """Fit a logistic regression with balanced class weights, keeping cues with non-zero weight.

    Each feature is scaled by its log lift, so that more predictive cues are penalised less.
    """
    n_cues = len(cues)
    is_toxic = examples["label"].to_numpy()
    n_words = examples["n_words"].to_numpy()
    cue_lists = examples["cues"].combine_chunks()
    row_ids = cue_lists.value_parent_indices().to_numpy()
    cue_ids = cue_lists.flatten().to_numpy()
    counts = examples["counts"].combine_chunks().flatten().to_numpy()

    def estimate_frequency(row_mask: np.ndarray, smoothing: float) -> np.ndarray:
        return (
            np.bincount(cue_ids, counts * row_mask[row_ids], n_cues) + smoothing
        ) / n_words[row_mask].sum()

    lift = estimate_frequency(is_toxic, 0.1) / estimate_frequency(~is_toxic, 1.0)
    scale = np.log(lift) * (lift >= MIN_LIFT)
    non_toxic_freq = estimate_frequency(~is_toxic, 0.1)
    features = (
        _cue_strength(counts, n_words[row_ids] * non_toxic_freq[cue_ids])
        * scale[cue_ids]
    )
    mean_log_length = np.log1p(n_words).mean()
    length_feature = mean_log_length - np.log1p(n_words)
    sample_weights = np.where(is_toxic, (~is_toxic).sum() / is_toxic.sum(), 1.0)

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        length_weight, bias = coefficients[n_cues:]
        cue_margin = np.bincount(
            row_ids, features * coefficients[cue_ids], len(is_toxic)
        )
        errors = sample_weights * (
            _sigmoid(cue_margin + length_weight * length_feature + bias) - is_toxic
        )
        cue_gradient = np.bincount(cue_ids, features * errors[row_ids], n_cues)
        penalty_gradient = _PENALTY * np.append(1 + coefficients[:-1], 0)
        return (
            np.append(cue_gradient, [errors @ length_feature, errors.sum()])
            + penalty_gradient
        )

    fitted = _minimise_rprop(
        compute_gradient, floor=np.append(np.zeros(n_cues + 1), -np.inf)
    )
    selected_ids, (length_weight, bias) = (
        np.flatnonzero(fitted[:n_cues]),
        fitted[n_cues:],
    )
    return CueRegression(
        tuple(cues[cue_id] for cue_id in selected_ids),
        fitted[selected_ids] * scale[selected_ids],
        non_toxic_freq[selected_ids],
        length_weight,
        bias + length_weight * mean_log_length,
    )


def _minimise_rprop(
    gradient: Callable[[np.ndarray], np.ndarray], floor: np.ndarray
) -> np.ndarray:
    """Minimise with resilient propagation (Rprop), using ``floor`` as the lower bound.

    A coefficient's step size grows while its gradient keeps the same sign.
    """
    coefficients = np.zeros(len(floor))
    steps = np.full(len(floor), 0.05)
    signs = 0
    for _ in range(_FIT_STEPS):
        signs, prev_signs = np.sign(gradient(coefficients)), signs
        steps = np.minimum(
            steps * np.choose((signs * prev_signs).astype(int) + 1, (0.5, 1, 1.2)), 0.5
        )
        signs[signs * prev_signs < 0] = 0
        coefficients = np.maximum(coefficients - signs * steps, floor)
    return coefficients


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, otherwise 0).

    Only the ``text`` column is read. All rows are preserved, including duplicates, and existing
    columns with either output name are overwritten.
    """
    configure_arrow_batch_size(documents.sparkSession)
    scored = documents.withColumn("score", model.score("text"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    configure_arrow_batch_size(documents.sparkSession)
    return documents.filter(model.score("text") < threshold)


def is_held_out(doc_id: Column) -> Column:
    """Flag the third of the documents that form the holdout set for model evaluation."""
    return crc32(doc_id.cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the holdout labels."""
    documents = read_documents(spark, data_dir)
    held_out = is_held_out(col("doc_id"))
    model = train_toxicity_model(
        documents, read_labels(spark, data_dir).filter(~held_out)
    )
    scored = score_toxicity(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
