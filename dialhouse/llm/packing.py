"""Pack documents into training sequences that each match a target source mixture."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, rpad, when

from dialhouse.llm.batches import (
    Batches,
    Columns,
    build_binary_array,
    map_batches,
    offsets,
    slice_batches,
    small_batches,
)
from dialhouse.llm.documents import doc_id, sanitized_text
from dialhouse.llm.tokenizing import TextEncoder
from dialhouse.operators.lookup import lookup_join
from dialhouse.operators.ordered import with_running_totals
from dialhouse.sources.scratch import materialize

TOKEN_ID_DTYPE = np.dtype("<u4")

_RUN_KEYS = ["partition", "source"]
_PARTITIONS_PER_BLOCK = 256
_SOURCE_BLOCKS = 1024
# Keep batches small, since every token of a rare source can become a separate piece.
_SPLIT_BATCH_BYTES = 1 << 19
_TOKENISED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "partition": pa.int32(),
        "tokens_before": pa.int64(),
        "doc_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source": pa.string(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)


class DeficitRoundRobin:
    """A deficit round-robin schedule over token queues of known length.

    Each round adds a quantum proportional to the queue's weight to its deficit counter, and each queue
    in turn emits as many whole tokens as its deficit allows. The remainder carries over, and empty queues
    are skipped. A queue has therefore emitted floor(rounds x quantum) tokens after any number of rounds,
    so each task can compute the deficits for its own windows without replaying earlier ones.
    """

    def __init__(self, lengths: Sequence[int], weights: Sequence[float]):
        self.lengths = np.array(lengths, np.int64)
        self._quanta = np.array(weights, np.float64) / max(weights, default=1)
        self._emptying_rounds = np.sort(np.append(0, self.lengths / self._quanta))
        self._tokens_by_then = np.minimum(
            np.outer(self._emptying_rounds, self._quanta), self.lengths
        ).sum(1)

    def served(self, totals: np.ndarray) -> np.ndarray:
        """Return the number of tokens served from each queue at each cumulative token count in `totals`."""
        min_rounds = np.interp(totals, self._tokens_by_then, self._emptying_rounds)
        max_rounds = np.interp(
            totals + len(self._quanta), self._tokens_by_then, self._emptying_rounds
        )
        low = np.maximum(min_rounds.astype(np.int64) - 1, 0)
        high = max_rounds.astype(np.int64) + 2
        while (low < high).any():
            middle = (low + high + 1) // 2
            within_total = self._after(middle).sum(axis=1) <= totals
            low = np.where(within_total, middle, low)
            high = np.where(within_total, high, middle - 1)
        served_counts = self._after(low)
        next_round = self._after(low + 1) - served_counts
        remaining = (totals - served_counts.sum(axis=1))[:, None] - (
            next_round.cumsum(axis=1) - next_round
        )
        return served_counts + remaining.clip(0, next_round)

    def _after(self, rounds: np.ndarray) -> np.ndarray:
        return np.minimum(np.outer(rounds, self._quanta), self.lengths).astype(np.int64)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    mixture: Mapping[str, float] | None = None,
    min_share: float = 1 / 64,
) -> DataFrame:
    """Split documents (doc_id, text, source) into pieces that fill sequences of `window` tokens.

    Returns doc_id, source, doc_tokens, start (in the document), length, sequence_id, offset (in the
    sequence) and ids (bytes of `TOKEN_ID_DTYPE`). Every document ends with `end_id`, every token belongs
    to exactly one piece, and only the last sequence can be incomplete.

    Each source is a token queue, and `DeficitRoundRobin` fills every window to within a few tokens of the
    target proportions. These default to the corpus proportions, with sources below `min_share` pooled into
    one queue. `mixture` assigns positive weights to specific sources; the rest are pooled and keep their
    share of the corpus. When a queue is exhausted, its share is redistributed among the others.
    Pooled sources are interleaved in proportion to their token counts, so they also get their share of
    every window. Rarer sources produce shorter pieces, down to a single token.

    The input's partition and row order is preserved within each source; shuffle first to change it. Only
    token counts per partition and source are aggregated across tasks, so no source is collected into one
    task. A null text is treated as empty and yields only `end_id`, and a null source is treated as ''. Long
    texts span multiple sequences. Duplicate rows and null ids are packed like any other row. Empty input
    produces empty output, and other columns are ignored.
    """
    if mixture and min(mixture.values()) <= 0:
        raise ValueError(
            "Mixture weights must be positive, since every token is packed"
        )
    encoder = TextEncoder(docs.sparkSession, tokenizer_path, end_id)
    with small_batches(docs.sparkSession):
        tokenised = materialize(_tokenise(docs, encoder), "tokens")
    runs = tokenised.groupBy(*_RUN_KEYS).agg(expr("sum(doc_tokens) AS tokens"))
    runs = materialize(runs, "token-runs")
    source_totals = materialize(
        runs.groupBy("source").agg(expr("sum(tokens) AS tokens")), "sources"
    )
    queue_index, schedule = _plan_queues(source_totals, mixture, min_share)
    run_offsets = materialize(
        _compute_run_offsets(runs, source_totals.withColumn("queue", queue_index)),
        "run-starts",
    )
    id_type = encoder.id_type

    def split_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids", _SPLIT_BATCH_BYTES):
            yield _split_into_pieces(batch, id_type, schedule, window)

    return map_batches(
        lookup_join(tokenised, run_offsets, _RUN_KEYS), split_batches, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from `pack_documents` into rows of sequence_id, n_tokens, piece_lengths and ids.

    `ids` is padded to `window` tokens unless its length is a power of two. `piece_lengths` gives the
    boundaries for attention masking.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        expr("sum(length) AS n_tokens"),
        expr("sort_array(collect_list(struct(offset, length, ids))) AS parts"),
    )
    concatenated_ids = expr(
        "aggregate(parts.ids, binary(''), (ids, more) -> concat(ids, more))"
    )
    padded_bytes = (
        expr(f"int(IF(bit_count(n_tokens) = 1, n_tokens, {window}))")
        * TOKEN_ID_DTYPE.itemsize
    )
    ids = rpad(
        concatenated_ids, padded_bytes, lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    )
    return sequences.withColumns(
        {"piece_lengths": col("parts.length"), "ids": ids}
    ).drop("parts")


def _tokenise(docs: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Return each document's token ids and its token offset within its partition and source."""

    def tokenise_batches(batches: Batches) -> Iterator[Columns]:
        running_totals: Counter[str] = Counter()
        for batch in slice_batches(batches):
            ids = encoder.encode(batch["text"])
            token_counts = pc.binary_length(ids).to_numpy() // encoder.id_type.itemsize
            tokens_before = []
            for source, count in zip(
                batch["source"].to_pylist(), token_counts.tolist()
            ):
                tokens_before.append(running_totals[source])
                running_totals[source] += count
            yield {
                "doc_id": batch["doc_id"],
                "source": batch["source"],
                "partition": np.full(len(batch), TaskContext.get().partitionId()),
                "tokens_before": tokens_before,
                "doc_tokens": token_counts,
                "ids": ids,
            }

    source = expr("make_valid_utf8(coalesce(string(source), '')) AS source")
    return map_batches(
        docs.select(doc_id(), source, sanitized_text()),
        tokenise_batches,
        _TOKENISED_SCHEMA,
    )


def _plan_queues(
    source_totals: DataFrame, mixture: Mapping[str, float] | None, min_share: float
) -> tuple[Column, DeficitRoundRobin]:
    """Return the queue index column and the schedule. `mixture` or `min_share` bounds the number of queues."""
    total_tokens = source_totals.selectExpr("coalesce(sum(tokens), 0)").first()[0]
    has_own_queue = (
        col("source").isin(*mixture)
        if mixture
        else col("tokens") >= min_share * total_tokens
    )
    lengths = dict(sorted(map(tuple, source_totals.filter(has_own_queue).collect())))
    raw_weights = np.array(
        [mixture[source] if mixture else tokens for source, tokens in lengths.items()],
        float,
    )
    weights = (
        raw_weights * (sum(lengths.values()) / raw_weights.sum()) if lengths else []
    )
    pooled_tokens = (
        [total_tokens - sum(lengths.values())]
        if total_tokens > sum(lengths.values())
        else []
    )
    queue_cases = (
        when(col("source") == source, index) for index, source in enumerate(lengths)
    )
    queue_index = coalesce(*queue_cases, lit(len(lengths)))
    return queue_index, DeficitRoundRobin(
        [*lengths.values(), *pooled_tokens], [*weights, *pooled_tokens]
    )


def _compute_run_offsets(runs: DataFrame, source_totals: DataFrame) -> DataFrame:
    """Return each run's start offset within its source, and that source's token range within its queue."""
    source_block = expr(f"pmod(xxhash64(source), {_SOURCE_BLOCKS})")
    source_ranges = with_running_totals(
        source_totals, ["queue"], source_block, ["source"], {"source_stop": "tokens"}
    )
    source_ranges = source_ranges.selectExpr(
        "source", "queue", "source_stop - tokens AS source_start", "source_stop"
    )
    run_block = expr(f"partition DIV {_PARTITIONS_PER_BLOCK}")
    run_ends = with_running_totals(
        runs, ["source"], run_block, ["partition"], {"run_end": "tokens"}
    )
    return run_ends.selectExpr(*_RUN_KEYS, "run_end - tokens AS run_start").join(
        source_ranges, "source"
    )


def _count_turns_below(
    positions: np.ndarray, turns: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Count how many of a queue's first `turns` turns are assigned to positions below `positions`.

    Turns alternate between the two halves of the queue, recursively. Any range of positions therefore gets
    a proportional share of any range of turns, and a task does not need the other sources' ranges.
    """
    counts = np.zeros_like(positions)
    while positions.any():
        half = (lengths + 1) >> 1
        in_first_half = positions < half
        counts += np.where(in_first_half, 0, (turns + 1) >> 1)
        positions = np.where(in_first_half, positions, positions - half)
        turns = (turns + in_first_half) >> 1
        lengths = (lengths + in_first_half) >> 1
    return counts


def _split_into_pieces(
    batch: pa.RecordBatch, id_type: np.dtype, schedule: DeficitRoundRobin, window: int
) -> Columns:
    """Split each document's token range in its source by bisecting the sequence ids, pruning empty halves."""
    queues = batch["queue"].to_numpy()
    source_ranges = np.stack(
        [batch["source_start"].to_numpy(), batch["source_stop"].to_numpy()]
    )
    doc_starts = batch["run_start"].to_numpy() + batch["tokens_before"].to_numpy()

    def count_served(
        rows: np.ndarray, sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Count the tokens that earlier sequences consumed from preceding sources and from each row's own."""
        unique_ids, inverse = np.unique(sequence_ids, return_inverse=True)
        by_queue = schedule.served(unique_ids * window)
        index = (inverse, queues[rows])
        low, high = _count_turns_below(
            source_ranges[:, rows], by_queue[index], schedule.lengths[queues[rows]]
        )
        return (by_queue.cumsum(axis=1) - by_queue)[index] + low, high - low

    rows, sequence_ids = np.arange(len(batch)), np.zeros(len(batch), np.int64)
    piece_starts = doc_starts
    piece_stops = doc_starts + batch["doc_tokens"].to_numpy()
    for level in reversed(range(int(schedule.lengths.sum() // window).bit_length())):
        midpoints = sequence_ids + (1 << level)
        splits = count_served(rows, midpoints)[1].clip(piece_starts, piece_stops)
        halves = np.stack(
            [
                [rows, sequence_ids, piece_starts, splits],
                [rows, midpoints, splits, piece_stops],
            ],
            axis=2,
        )
        rows, sequence_ids, piece_starts, piece_stops = halves[:, halves[2] < halves[3]]
    (preceding_start, own_start), (preceding_stop, _) = count_served(
        rows, sequence_ids
    ), count_served(rows, sequence_ids + 1)
    lengths = piece_stops - piece_starts
    ids = np.frombuffer(b"".join(batch["ids"].to_pylist()), id_type).astype(
        TOKEN_ID_DTYPE
    )
    return {
        **{name: batch[name].take(rows) for name in ("doc_id", "source", "doc_tokens")},
        "start": piece_starts - doc_starts[rows],
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": preceding_stop - preceding_start + piece_starts - own_start,
        "ids": build_binary_array(ids, offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
    }
