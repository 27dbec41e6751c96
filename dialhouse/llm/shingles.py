"""Build shingle sets for a corpus's distinct texts, with shingles ranked by document frequency."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from dialhouse.llm.batches import (
    Batches,
    rows_to_columns,
    build_binary_array,
    offsets,
    slice_batches,
)
from dialhouse.llm.words import WHITESPACE_SPLIT_TABLE, WordBatch

# Shard size scales with the square root of the corpus size, up to a cap, to keep the shuffled arrays long.
_SHARD_GROWTH = 64
_MAX_SHARD_BYTES = 32 << 20
_SHARDS_PER_COUNTER = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVELS_PER_DOUBLING = 6
_COUNT_SCHEMA = pa.schema(
    {
        "counter": pa.int64(),
        "shard": pa.int64(),
        "tags": pa.binary(),
        "counts": pa.binary(),
    }
)
_LEVEL_SCHEMA = pa.schema(
    {"counter": pa.int64(), "shard": pa.int64(), "levels": pa.binary()}
)
_SHINGLE_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "set_id": pa.int64(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "shared": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)


def text_digest() -> Column:
    """Return a 128-bit digest of the `text` column, treating null as an empty string."""
    return expr("unhex(left(sha2(coalesce(string(text), ''), 256), 32)) AS digest")


def build_ranked_shingle_sets(
    docs: DataFrame, text_bytes: int, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Return one row per distinct text with its digest, set_id, set size and shared shingle count (n_shared).

    Sets with enough shared shingles to reach the threshold also get `shared`, the sorted 64-bit hashes of
    those shingles, and `prefix`, the rarest of them in frequency order. The prefix is long enough that any
    similar set contains at least one of its shingles (prefix filtering).

    Texts are hash-partitioned into small shards. Each shard pre-aggregates its shingle counts, packs them
    into arrays and shuffles them to the counter (reducer) for that hash range, which returns log-scaled
    global counts. A very frequent shingle therefore costs only one entry per shard. Counters identify
    shingles by 32 bits; a collision inflates both frequencies equally for every text that contains either
    shingle, so no similar pair is missed.
    """
    shard_count = ceil(
        max(sqrt(text_bytes) / _SHARD_GROWTH, text_bytes / _MAX_SHARD_BYTES, 1)
    )
    counter_count = ceil(shard_count / _SHARDS_PER_COUNTER)
    texts = docs.select(
        text_digest(), expr("binary(coalesce(string(text), '')) AS text")
    )
    texts = texts.mapInArrow(_deduplicate_within_partition, texts.schema)
    partitioned = texts.withColumn(
        "shard", pmod(xxhash64("digest"), lit(shard_count))
    ).repartition("shard")
    shards = partitioned.dropDuplicates(["shard", "digest"]).groupBy("shard")

    def count_shingles(shard: pa.Table) -> pa.Table:
        return _count_shard_shingles(shard, shingle_size, counter_count)

    def rank_shingles(shard: pa.Table, level_table: pa.Table) -> pa.Table:
        return pa.table(
            rows_to_columns(
                _rank_shard_shingles(shard, level_table, shingle_size, threshold),
                _SHINGLE_SET_SCHEMA,
            ),
            _SHINGLE_SET_SCHEMA,
        )

    counts = shards.applyInArrow(count_shingles, from_arrow_schema(_COUNT_SCHEMA))
    levels = counts.groupBy("counter").applyInArrow(
        _compute_frequency_levels, from_arrow_schema(_LEVEL_SCHEMA)
    )
    return shards.cogroup(levels.groupBy("shard")).applyInArrow(
        rank_shingles, from_arrow_schema(_SHINGLE_SET_SCHEMA)
    )


def _deduplicate_within_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Deduplicate texts within a partition so that heavily duplicated texts don't inflate the shuffle."""
    seen: set[bytes] = set()
    for batch in slice_batches(batches):
        row_by_digest = {
            digest: row
            for row, digest in enumerate(batch["digest"].to_pylist())
            if digest not in seen
        }
        seen.update(row_by_digest)
        yield batch.take(pa.array(row_by_digest.values(), pa.int64()))


def _shingle_shard(
    shard: pa.Table, shingle_size: int
) -> tuple[list[bytes], list[np.ndarray]]:
    """Return the shard's sorted digests and the sorted, distinct shingle hashes of each text."""
    shard = shard.sort_by("digest")
    words = WordBatch(shard["text"], WHITESPACE_SPLIT_TABLE)
    encoded_words = words.values.dictionary_encode()
    word_hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded_words.dictionary.to_pylist()), np.uint64
    )
    word_hashes = word_hashes[encoded_words.indices.to_numpy()]
    ngram_hashes = [word_hashes]
    for shift in range(1, shingle_size):
        ngram_hashes.append(
            ngram_hashes[-1][:-1] * _HASH_MULTIPLIER + word_hashes[shift:]
        )
    shingle_sets = []
    for start, stop in pairwise(words.bounds.tolist()):
        ngram_size = max(min(stop - start, shingle_size), 1)
        shingles = np.sort(ngram_hashes[ngram_size - 1][start : stop - ngram_size + 1])
        shingle_sets.append(
            np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])
        )
    return shard["digest"].to_pylist(), shingle_sets


def _count_shard_shingles(
    shard: pa.Table, shingle_size: int, counter_count: int
) -> pa.Table:
    shingles, counts = np.unique(
        np.concatenate(_shingle_shard(shard, shingle_size)[1]), return_counts=True
    )
    counter_ids, sizes = np.unique(
        ((shingles >> 32) * counter_count) >> 32, return_counts=True
    )
    columns = {
        "counter": counter_ids,
        "shard": np.full(len(counter_ids), shard["shard"][0].as_py()),
        "tags": build_binary_array(shingles.astype(np.uint32), 4 * offsets(sizes)),
        "counts": build_binary_array(
            counts.clip(max=255).astype(np.uint8), offsets(sizes)
        ),
    }
    return pa.table(columns, _COUNT_SCHEMA)


def _compute_frequency_levels(requests: pa.Table) -> pa.Table:
    """Return each shard's log-scaled shingle frequencies in request order. Level 0 means only one text."""
    counts = requests["counts"].to_pylist()
    tags = np.frombuffer(b"".join(requests["tags"].to_pylist()), np.uint32)
    tag_indices = np.unique(tags, return_inverse=True)[1]
    doc_frequencies = np.bincount(
        tag_indices, np.frombuffer(b"".join(counts), np.uint8)
    )
    levels = (
        (_LEVELS_PER_DOUBLING * np.log2(doc_frequencies))
        .clip(max=255)
        .astype(np.uint8)[tag_indices]
    )
    packed_levels = build_binary_array(levels, offsets(list(map(len, counts))))
    return pa.table(
        [requests["counter"], requests["shard"], packed_levels], schema=_LEVEL_SCHEMA
    )


def _rank_shard_shingles(
    shard: pa.Table, level_table: pa.Table, shingle_size: int, threshold: Fraction
) -> Iterator[tuple]:
    digests, shingle_sets = _shingle_shard(shard, shingle_size)
    levels = np.frombuffer(
        b"".join(level_table.sort_by("counter")["levels"].to_pylist()), np.uint8
    )
    levels = levels[np.unique(np.concatenate(shingle_sets), return_inverse=True)[1]]
    levels_by_set = np.split(levels, offsets(list(map(len, shingle_sets)))[1:-1])
    first_set_id = shard["shard"][0].as_py() << 32
    for set_id, (digest, shingles, levels) in enumerate(
        zip(digests, shingle_sets, levels_by_set), first_set_id
    ):
        n_shared = np.count_nonzero(levels)
        overlap_slack = n_shared - ceil(threshold * len(shingles))
        if n_shared and overlap_slack >= 0:
            shared = shingles[levels > 0]
            prefix = shared[
                np.argsort(levels[levels > 0], kind="stable")[: overlap_slack + 1]
            ]
            yield digest, set_id, len(
                shingles
            ), n_shared, shared.tobytes(), prefix.view(np.int64)
        else:
            yield digest, set_id, len(shingles), n_shared, None, None
