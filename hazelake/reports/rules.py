"""Classification using a user-maintained table of threshold rules."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, struct, when

from hazelake.feeds import AIR
from hazelake.sources.bronze import read_bronze
from hazelake.sources.lake import read_input
from hazelake.sources.schemas import BAND_RULES


def rule_bands(rules: DataFrame) -> DataFrame:
    """Convert ordered threshold rules into non-overlapping labelled bands.

    A band's upper bound is ``reach`` and its lower bound is ``covered``, the highest upper bound of
    the preceding rules. Each scheme and measure ends with an unlabelled catch-all band, flagged
    ``is_rest``.
    """
    keys = ["scheme", "measure"]
    catch_all = rules.select(*keys, lit(True).alias("is_rest")).distinct()
    priority_window = Window.partitionBy(*keys).orderBy(
        "is_rest", "rule_id", "upper_bound", "inclusive", "label"
    )
    upper_limit = struct(
        isnull("upper_bound").alias("is_open"),
        "upper_bound",
        coalesce("inclusive", lit(False)).alias("inclusive"),
    )
    return (
        rules.withColumn("is_rest", lit(False))
        .unionByName(catch_all, allowMissingColumns=True)
        .withColumn("reach", upper_limit)
        .withColumn(
            "covered",
            F.max(upper_limit).over(
                priority_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(*keys, "label", "reach", "covered", "is_rest")
    )


def count_by_rules(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the readings per capital, scheme, measure and label of the first matching rule.

    Null and unmatched values get a null label. A range join matches each value to one band per
    scheme of its measure. The join condition supports codegen, unlike searching an array of rules.
    """
    value = col("value")

    def is_within(limit: Column) -> Column:
        bound = limit["upper_bound"]
        in_range = (
            limit["is_open"] | (value < bound) | ((value == bound) & limit["inclusive"])
        )
        return limit.isNotNull() & in_range

    is_in_band = is_within(col("reach")) & ~is_within(col("covered"))
    return (
        readings.unpivot("capital", list(AIR.measures), "measure", "value")
        .join(rule_bands(rules), "measure")
        .filter(when(value.isNull(), col("is_rest")).otherwise(is_in_band))
        .groupBy("capital", "scheme", "measure", "label")
        .agg(count("*").alias("readings"))
    )


def classify_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each capital's readings in every band that the rule table defines."""
    rules = read_input(spark, data_dir, BAND_RULES)
    return count_by_rules(read_bronze(spark, data_dir, AIR), rules)
