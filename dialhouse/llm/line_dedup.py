"""Corpus-wide deduplication of line spans using content-defined chunking."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    sort_array,
    when,
)
from xxhash import xxh3_64_intdigest

from dialhouse.llm.batches import (
    Batches,
    Columns,
    rows_to_columns,
    as_tuples,
    map_batches,
    slice_batches,
)
from dialhouse.llm.documents import join_on_unique_key, with_row_key, row_key
from dialhouse.operators.lookup import lookup_join
from dialhouse.sources.scratch import materialize

_HASH_MASK = (1 << 64) - 1
# The rolling hash shifts by this many bits per line, so it depends only on the last two lines.
_ROLLING_HASH_BITS = 32
_CHUNK_SCHEMA = pa.schema(
    {
        "row_key": pa.string(),
        "start": pa.int32(),
        "stop": pa.int32(),
        "hash": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking of lines. Blank lines are not counted.

    Once a chunk reaches `min_lines` and `min_bytes`, it ends at `max_lines` or at a boundary chosen by a
    rolling hash of the most recent lines, with probability 1 / `boundary_odds` per line. Inserting text
    therefore shifts only nearby boundaries. A line with more than `paragraph_words` words is treated as an
    unwrapped paragraph and forms its own chunk. Leftover lines before a paragraph or at the end of the text
    form an additional chunk together with the adjacent one. This ensures that a short line is only removed
    along with its context, and that removing a duplicate leaves no fragments.
    """

    min_lines: int = 2
    min_bytes: int = 40
    boundary_odds: int = 2
    max_lines: int = 16
    paragraph_words: int = 50

    def split(self, lines: list[bytes]) -> list[tuple[int, int]]:
        """Return the (start, stop) line indices of each chunk."""
        chunks: list[tuple[int, int]] = []
        pending: list[int] = []
        rolling_hash = pending_bytes = 0
        for line_index, line in enumerate(lines):
            word_count = len(line.split(None, self.paragraph_words))
            if not word_count:
                continue
            rolling_hash = (
                (rolling_hash << _ROLLING_HASH_BITS) + xxh3_64_intdigest(line)
            ) & _HASH_MASK
            is_paragraph = word_count > self.paragraph_words
            if is_paragraph and pending:
                chunks.append((line_index, line_index + 1))
            pending.append(line_index)
            pending_bytes += len(line)
            meets_min_size = (
                len(pending) >= self.min_lines and pending_bytes >= self.min_bytes
            )
            at_boundary = (
                rolling_hash >> _ROLLING_HASH_BITS
            ) % self.boundary_odds == 0 or len(pending) >= self.max_lines
            if is_paragraph or (meets_min_size and at_boundary):
                chunks.append((pending[0], line_index + 1))
                pending, pending_bytes = [], 0
        if pending and chunks:
            chunks.append((chunks[-1][0], pending[-1] + 1))
        if pending and meets_min_size:
            chunks.append((pending[0], pending[-1] + 1))
        return chunks

    def passages(self, lines: list[bytes]) -> set[tuple[int, int]]:
        """Return the shortest spans of more than `paragraph_words` words starting or ending at each line.

        The spans within a longer passage cover all of its words and are independent of the surrounding
        lines, so a duplicate passage is detected in full wherever `split` places its boundaries.
        """
        word_counts = (len(line.split(None, self.paragraph_words)) for line in lines)
        spans: set[tuple[int, int]] = set()
        window: deque[tuple[int, int]] = deque()
        start, window_words = None, 0
        for line_index, word_count in enumerate(word_counts):
            if not word_count:
                continue
            window.append((line_index, word_count))
            window_words += word_count
            while window_words > self.paragraph_words:
                start, evicted_words = window.popleft()
                window_words -= evicted_words
                spans.add((start, line_index + 1))
            if start is not None:
                spans.add((start, line_index + 1))
        return spans


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    spans_column: str | None = "removed",
    drop_emptied: bool = False,
) -> DataFrame:
    """Return `docs` with duplicate chunks of lines removed from `text`.

    Chunks are counted by hash across the corpus, and only those that share a hash are compared byte for
    byte. The first occurrence is kept, ordered by doc_id (nulls first) and then by line. Duplicates within
    a document are removed too. Both steps use partial aggregation before the shuffle, so a very common
    chunk does not cause skew. The overlapping spans from `ChunkingConfig.passages` are also treated as
    chunks, so a duplicate span of whole lines with more than `paragraph_words` words loses all its words.

    `spans_column` lists the removed spans as zero-based start and stop line indices, and overwrites any
    column of that name. `n_chars`, if present, is recomputed for modified texts; other columns pass
    through. With `drop_emptied`, documents reduced to whitespace are dropped. Null and empty texts are
    unchanged, and long texts are not truncated. Rows with the same id and text are treated as one document
    and get the same result. Empty input produces empty output.
    """
    duplicate_spans = _find_duplicate_spans(docs, chunking)
    joined = join_on_unique_key(with_row_key(docs), duplicate_spans, "row_key", "left")
    joined = joined.withColumn(
        "lines", expr("IF(spans IS NULL, NULL, split(row.text, '\n'))")
    )
    gap_bounds_sql = (
        "array_prepend(spans.stop, 0), array_append(spans.start, size(lines))"
    )
    text_sql = f"array_join(flatten(zip_with({gap_bounds_sql}, (start, stop) -> {_slice_lines_sql('start', 'stop')})), '\n')"
    cleaned = joined.selectExpr(
        "row", "spans", f"IF(spans IS NULL, row.text, {text_sql}) AS text"
    )
    if drop_emptied:
        cleaned = cleaned.filter(isnull("spans") | col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(isnull("spans"), col("row.n_chars")).otherwise(length)
        )
    if spans_column:
        row = row.withField(spans_column, coalesce("spans", array()))
    return cleaned.select(row.alias("row")).select("row.*")


def _find_duplicate_spans(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return the sorted `spans` to remove for each `row_key` that contains duplicates."""
    chunks = materialize(_hash_chunks(docs, chunking), "chunks")
    duplicate_hashes = materialize(
        chunks.groupBy("hash").count().filter("count > 1").select("hash"), "repeated"
    )
    candidates = lookup_join(chunks, duplicate_hashes, "hash", "left_semi").groupBy(
        "row_key"
    )
    candidates = materialize(
        candidates.agg(expr("collect_set(struct(start, stop)) AS spans")), "suspects"
    )
    content_sql = (
        f"array_join({_slice_lines_sql('span.start', 'span.stop')}, '\n') AS content"
    )
    chunk_contents = (
        join_on_unique_key(
            docs.select(row_key(), "doc_id", "text"), candidates, "row_key"
        )
        .selectExpr("doc_id", "row_key", "spans", "split(text, '\n') AS lines")
        .selectExpr(
            "doc_id",
            "row_key",
            f"inline(transform(spans, span -> struct(span AS span, {content_sql})))",
        )
    )
    first_occurrences = chunk_contents.groupBy("content").agg(
        expr("min(struct(doc_id, row_key, span)) AS first")
    )
    retained_spans = (
        first_occurrences.select("first.*")
        .groupBy("row_key")
        .agg(expr("collect_list(span) AS kept"))
    )
    duplicate_spans = candidates.join(retained_spans, "row_key", "left").selectExpr(
        "row_key", "array_except(spans, coalesce(kept, array())) AS spans"
    )
    return materialize(
        _merge_spans(duplicate_spans.filter("size(spans) > 0")), "repeats"
    )


def _merge_spans(duplicate_spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans. A new span begins where a sorted start exceeds the previous stop."""
    starts_sql = "filter(starts, (start, at) -> at = 0 OR start > stops[at - 1])"
    stops_sql = (
        "filter(stops, (stop, at) -> at = size(stops) - 1 OR starts[at + 1] > stop)"
    )
    bounds = duplicate_spans.withColumns(
        {"starts": sort_array("spans.start"), "stops": sort_array("spans.stop")}
    )
    merged_sql = f"zip_with({starts_sql}, {stops_sql}, (start, stop) -> struct(start AS start, stop AS stop))"
    return bounds.selectExpr("row_key", f"{merged_sql} AS spans")


def _slice_lines_sql(start: str, stop: str) -> str:
    """Build SQL for a range of `lines`. Inside a lambda, `slice` would copy the whole array for each range."""
    return f"IF({start} < {stop}, transform(sequence({start}, {stop} - 1), at -> lines[at]), array())"


def _hash_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    def iter_chunk_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
        for key, text in as_tuples(batch):
            lines = text.split(b"\n")
            for start, stop in sorted(
                chunking.passages(lines).union(chunking.split(lines))
            ):
                content = b"\n".join(lines[start:stop])
                if len(content) >= chunking.min_bytes:
                    yield key, start, stop, _chunk_hash(content)

    def hash_batches(batches: Batches) -> Iterator[Columns]:
        return (
            rows_to_columns(iter_chunk_rows(batch), _CHUNK_SCHEMA)
            for batch in slice_batches(batches)
        )

    texts = docs.filter(isnotnull("text")).select(
        row_key(), col("text").cast("binary").alias("text")
    )
    return map_batches(texts, hash_batches, _CHUNK_SCHEMA)


def _chunk_hash(content: bytes) -> int:
    return xxh3_64_intdigest(content) >> 1
