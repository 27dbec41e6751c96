"""Queries that run each corpus operator with standard parameters on a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, expr

from dialhouse.llm.capture_index import build_url_ranges
from dialhouse.llm.decontamination import flag_contaminated
from dialhouse.llm.jaccard import group_near_duplicates
from dialhouse.llm.license_notices import LICENSE_NOTICES, MARKER_PHRASES
from dialhouse.llm.licenses import scan_licenses
from dialhouse.llm.line_dedup import remove_repeated_chunks
from dialhouse.llm.neighbours import find_nearest_neighbours
from dialhouse.llm.packing import pack_documents
from dialhouse.llm.quality import (
    fit_quality_model,
    compute_document_statistics,
    score_quality,
)
from dialhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from dialhouse.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from dialhouse.llm.warc import read_captures, write_archives
from dialhouse.sources.scratch import materialize, create_scratch_folder

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels. One fifth of the ids is held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence labels and best score. The base columns cover only marker phrases."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents"), MARKER_PHRASES + LICENSE_NOTICES
    )
    marker_matches = F.filter(
        "matches", lambda match: match["template"] < len(MARKER_PHRASES)
    )
    return scanned.withColumn("base", marker_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.word) AS first_word",
        "array_max(base.word) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(sort_array(array_distinct(matches.label)), ',') AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality."""
    doc_stats = materialize(
        compute_document_statistics(read_table(spark, data_dir, "documents")),
        "statistics",
    )
    model = fit_quality_model(doc_stats, read_training_labels(spark, data_dir))
    return _select_predictions(
        score_quality(doc_stats, model), QUALITY_THRESHOLD, "ridge_score"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to its host's links."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the chunks of lines that occur earlier in the corpus."""
    cleaned = remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    line_count_sql = (
        "aggregate(removed, 0L, (lines, span) -> lines + span.stop - span.start)"
    )
    return cleaned.selectExpr(
        "doc_id", "text", f"{line_count_sql} AS removed_lines", "removed"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with substituted values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_table(spark, data_dir, "documents"), benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is toxic, along with the offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, read_training_labels(spark, data_dir))
    return _select_predictions(
        score_toxicity(docs, model), TOXICITY_THRESHOLD, "offending"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    nearest = find_nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))
    return nearest.withColumnRenamed("distance", "score")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the `packing_manifest` for all documents, without the token ids."""
    return packing_manifest(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's position in the 2048-token sequences, its token ids and their checksum.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard threshold of 0.75 on five-word shingles."""
    groups = group_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read each back by URL and summarise the retrieved record."""
    pages = read_table(spark, data_dir, "pages")
    archive_dir = create_scratch_folder(spark, "archives")
    write_archives(pages, archive_dir)
    return read_captures(build_url_ranges(pages), archive_dir).selectExpr(
        "page_id",
        "bigint(octet_length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def _is_held_out() -> Column:
    return expr("crc32(string(doc_id)) % 5 <=> 0")


def _select_predictions(
    scored: DataFrame, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, *extra_columns
    )
