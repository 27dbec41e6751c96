"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the output of the previous stage, and the data directory containing the
`labels` and `benchmark` tables. All stages but the last preserve their input columns, regardless of
column names. Every stage accepts nulls in any column, texts of any length and an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dialhouse.llm.decontamination import drop_contaminated
from dialhouse.llm.jaccard import drop_near_duplicates
from dialhouse.llm.line_dedup import remove_repeated_chunks
from dialhouse.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_manifest,
    read_table,
    read_training_labels,
)
from dialhouse.llm.toxicity import drop_toxic, fit_toxicity_model
from dialhouse.sources.scratch import create_scratch_folder, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model to the labels and drop the documents it flags. Duplicate rows get the same result."""
    return drop_toxic(
        docs,
        fit_toxicity_model(docs, read_training_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated chunks of lines, and drop documents that become empty as a result.

    Texts that were already null or empty are kept, and duplicate rows get the same result.
    """
    return remove_repeated_chunks(docs, spans_column=None, drop_emptied=True)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, the one with the smallest id. All texts without words are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of packed training sequences. A null text yields only its EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on `documents`, writing each stage's output as Parquet to the shared scratch folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
