"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last return the filtered documents with their schema unchanged.
See `linkaudit.llm.filters` for how rows with null or duplicate ids are distinguished. Texts are
never truncated, extra columns never cause name collisions, and every stage accepts empty input.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from linkaudit.llm.filters import (
    drop_contaminated,
    drop_low_quality,
    drop_near_duplicates,
)
from linkaudit.llm.queries import read_table, write_sequences
from linkaudit.workspace import make_temp_path, materialize

log = logging.getLogger("linkaudit.corpus_pipeline")

# Spark config key for the training sequence output directory, which must be a new path.
SEQUENCES_FOLDER = "spark.linkaudit.sequences.folder"


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all rows as packed 4096-token sequences and return the position of each chunk.

    A null text yields only the EOS token. Sequences are written to the directory configured by
    `SEQUENCES_FOLDER`, or a new one under the shared directory, and outlive the application.
    """
    output_path = spark.conf.get(SEQUENCES_FOLDER, None) or make_temp_path(
        spark, "sequences"
    )
    layout_df = write_sequences(docs, output_path)
    log.info("the training sequences are in %s", output_path)
    return layout_df


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
