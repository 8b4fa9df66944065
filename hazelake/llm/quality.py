"""Quality rules whose thresholds adapt to each language and source.

Baselines vary: German has long words, and source code has many symbols. Each metric therefore gets
a quantile sketch per language and source, and a document fails if it lies far outside its group's
quartiles. Unlike a percentile cutoff, this drops nothing from a group without outliers.
"""

from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    length,
    lit,
    map_from_arrays,
    map_from_entries,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from hazelake.llm import quantiles
from hazelake.llm.corpus import broadcast_if_small, read_documents, unique_column_name
from hazelake.llm.text import WHITE_SPACE, bind, sanitise_text, shingle_at, words
from hazelake.sources.storage import materialize

# Fixed thresholds for the base rules, which apply to every group.
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# A threshold lies this many interquartile ranges beyond its quartile: Tukey's outer fence.
IQR_MULTIPLIER = 3.0

# A (language, source) group with fewer documents falls back to the language-level quartiles.
MIN_GROUP_SIZE = 30


@dataclass(frozen=True)
class QualityRule:
    """An upper bound, and optionally a lower bound, on the ratio of two metrics.

    ``min_spread`` is a minimum for the interquartile range, which can be near zero when most texts
    have no symbols or are duplicates of each other.
    """

    name: str
    part: str
    whole: str
    min_spread: float
    has_floor: bool = False

    def ratio(self, metrics: Column) -> Column:
        return try_divide(metrics[self.part], metrics[self.whole])


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, has_floor=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.15),
    QualityRule("echoed_words", "n_echoed_words", "n_words", 0.05),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("non_letters", "n_non_letters", "word_chars", 0.06),
)

_LENGTH_METRIC = "n_words"


def measure(text: Column | str) -> Column:
    """Return a struct of the counts used by the quality rules; all are 0 for null or empty text.

    ``n_lines`` counts non-blank lines and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once, and
    ``n_echoed_words`` those that equal the preceding word.
    """

    def compute_counts(
        text_words: Column, lines: Column, filtered_chars: Column
    ) -> Column:
        def count_chars(pattern: str) -> Column:
            return length(filtered_chars) - length(
                regexp_replace(filtered_chars, f"{pattern}+", "")
            )

        consecutive_repeats = F.filter(
            text_words, lambda word, i: word == get(text_words, i - 1)
        )
        fields = {
            "n_words": size(text_words),
            "word_chars": length(concat_ws("", text_words)),
            "n_symbols": count_chars("[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(text_words),
            "n_lines": size(lines),
            "n_echoed_words": size(consecutive_repeats),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_non_letters": count_chars(r"[^\p{L}\p{M}]"),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in fields.items())
        )

    def split_and_count(value: Column) -> Column:
        lines = F.filter(
            split(value, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        )
        filtered_chars = regexp_replace(value, f"[a-z{WHITE_SPACE}]+", "")
        return bind(compute_counts, words(value), lines, filtered_chars)

    return bind(split_and_count, sanitise_text(text))


def _count_repeated_words(text_words: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, i: Column) -> Column:
            return least(get(starts, i + 1) - start, lit(REPEAT_WINDOW))

        return aggregate(transform(starts, non_overlapping_length), lit(0), add)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                *(get(sorted_ngrams, i + offset)["text"] for offset in (-1, 1))
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_from_ngrams(ngrams: Column) -> Column:
        indexed_ngrams = transform(
            ngrams, lambda ngram, i: struct(ngram.alias("text"), i.alias("start"))
        )
        n_repeated = bind(
            count_covered_words, bind(find_duplicate_starts, sort_array(indexed_ngrams))
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_repeated).otherwise(
            0
        )

    start_words = F.slice(
        text_words, 1, greatest(size(text_words) - REPEAT_WINDOW + 1, lit(0))
    )
    return bind(
        count_from_ngrams,
        transform(start_words, lambda _, i: shingle_at(text_words, i, REPEAT_WINDOW)),
    )


def sketch_measures(documents: DataFrame, metrics: Column) -> DataFrame:
    """Build a quantile sketch per ``lang``, ``source`` and ``metric``, skipping texts with no words."""

    def build_metric_map(counts: Column) -> Column:
        values = [
            counts[_LENGTH_METRIC].cast("double"),
            *(rule.ratio(counts) for rule in RULES),
        ]
        names = lit([_LENGTH_METRIC, *(rule.name for rule in RULES)])
        return when(counts[_LENGTH_METRIC] > 0, map_from_arrays(names, array(*values)))

    values = explode_outer(bind(build_metric_map, metrics)).alias("metric", "value")
    metrics_df = documents.select("lang", "source", values)
    return quantiles.sketch(metrics_df, ["lang", "source", "metric"], col("value"))


def group_quartiles(
    sketches: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return each (language, source) ``group`` with a map of its reference ``quartiles`` by metric.

    ``sketches`` may be a union of the sketches from several batches.
    """

    def compute_quartiles(*keys: str) -> DataFrame:
        group_cols = [*keys, "metric"]
        quartiles = quantiles.quantiles(
            quantiles.merge(sketches, group_cols), group_cols, (0.25, 0.5, 0.75)
        )
        by_metric = map_from_entries(collect_list(struct("metric", "quantiles")))
        return quartiles.groupBy(*keys).agg(
            by_metric.alias("quartiles"), F.max("count").alias("n")
        )

    by_source = compute_quartiles("lang", "source").alias("own")
    by_language = compute_quartiles("lang").alias("language")
    has_enough_docs = col("own.n") >= min_group_size
    reference_quartiles = when(has_enough_docs, col("own.quartiles")).otherwise(
        col("language.quartiles")
    )
    return by_source.join(
        by_language, col("own.lang").eqNullSafe(col("language.lang"))
    ).select(
        struct("own.lang", "own.source").alias("group"),
        reference_quartiles.alias("quartiles"),
    )


def fails_base_rules(metrics: Column) -> Column:
    """Return whether a text is too short or too repetitive, regardless of its group."""
    n_words = metrics["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * n_words
    )


def broken_rules(
    metrics: Column, quartiles: Column, iqr_multiplier: float = IQR_MULTIPLIER
) -> Column:
    """Return the names of the rules a text violates; a value exactly at a threshold passes.

    Ratios vary more in short texts, so below the median length the bounds widen in proportion to
    the standard error.
    """
    median_to_length_ratio = try_divide(
        quartiles[_LENGTH_METRIC][1], metrics[_LENGTH_METRIC]
    )
    scaled_multiplier = iqr_multiplier * sqrt(
        greatest(median_to_length_ratio, lit(1.0))
    )

    def check_rule(rule: QualityRule) -> Column:
        q1 = quartiles[rule.name][0]
        q3 = quartiles[rule.name][2]
        margin = scaled_multiplier * greatest(q3 - q1, lit(rule.min_spread))
        is_outlier = rule.ratio(metrics) > q3 + margin
        if rule.has_floor:
            is_outlier |= rule.ratio(metrics) < q1 - margin
        return when(is_outlier, rule.name)

    return array_compact(array(*map(check_rule, RULES)))


def assess_quality(
    documents: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return ``doc_id``, the ``measure`` counts, ``base_failed``, ``broken`` and ``kept`` per row.

    Null or empty text fails the base rules. A null ``lang`` or ``source`` is a valid grouping key.
    Duplicate rows are each counted and evaluated. Other columns are ignored.
    """
    metrics = col("measures")
    metrics_df = materialize(
        documents.select("doc_id", "lang", "source", measure("text").alias("measures"))
    )
    quartiles_df = broadcast_if_small(
        group_quartiles(sketch_measures(metrics_df, metrics), min_group_size)
    )
    assessed_df = metrics_df.join(
        quartiles_df, struct("lang", "source") == col("group"), "left"
    ).select(
        "doc_id",
        "measures.*",
        fails_base_rules(metrics).alias("base_failed"),
        broken_rules(metrics, col("quartiles"), iqr_multiplier).alias("broken"),
    )
    return assessed_df.withColumn("kept", ~col("base_failed") & (size("broken") == 0))


def drop_low_quality(
    documents: DataFrame,
    iqr_multiplier: float = IQR_MULTIPLIER,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all columns.

    Metrics are computed twice, which is cheaper than shuffling the texts to join with the results.
    """
    group_col = unique_column_name(documents, "group")
    quartiles_col = unique_column_name(documents, "quartiles")
    quartiles_df = group_quartiles(
        sketch_measures(documents, measure("text")), min_group_size
    )

    def passes_rules(metrics: Column) -> Column:
        violations = broken_rules(metrics, col(quartiles_col), iqr_multiplier)
        return ~fails_base_rules(metrics) & (size(violations) == 0)

    lookup_df = broadcast_if_small(quartiles_df.toDF(group_col, quartiles_col))
    joined_df = documents.join(lookup_df, struct("lang", "source") == col(group_col))
    return joined_df.filter(bind(passes_rules, measure("text"))).drop(
        group_col, quartiles_col
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts, pass/fail result and violated adaptive rules."""
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        concat_ws(",", "broken").alias("broken_rules"),
    )
