"""Corpus pipeline from raw documents to packed tokens: filter, deduplicate, mask, mix and pack.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` table. All stages except the last preserve the input columns, including extra ones. Null
text is treated as empty but remains null, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from hazelake.llm import mixing, packing, pii, simhash, toxicity
from hazelake.llm.corpus import read_documents, read_labels
from hazelake.sources.storage import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier and drop toxic documents. Keep all rows if the labels lack a class."""
    return toxicity.drop_toxic(
        docs, toxicity.train_toxicity_model(docs, read_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping the lowest ID in each near-duplicate cluster.

    Exact duplicate rows form a cluster, as do all documents with empty text.
    """
    return simhash.drop_near_duplicates(docs, width=3, max_distance=2)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped."""
    return pii.mask_personal_data(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target domain weights. Without labels, keep each row once."""
    return mixing.fit_language_mixture(docs, read_labels(spark, sf_dir)).apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's token IDs, checksum and position."""
    return packing.pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to a new directory named after it, which the next stage reads. These
    go under ``output_dir``, or a shared scratch directory that lasts until the application ends.
    """
    base_dir = output_dir or create_scratch_folder(spark)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs
