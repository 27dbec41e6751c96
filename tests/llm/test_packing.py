import os
import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from dialhouse.llm import tokenizing
from dialhouse.llm.batches import MAX_BATCH_BYTES_CONFIG, map_batches, small_batches
from dialhouse.llm.packing import (
    TOKEN_ID_DTYPE,
    DeficitRoundRobin,
    assemble_sequences,
    pack_documents,
)
from dialhouse.llm.tokenizing import TextEncoder
from tests.llm.support import generate_text, with_conflicting_columns

EDGE_CASE_FRAGMENTS = [*" \n\t\0\x1c\xa0\u2003\u0301eΣİ'7!😀", "'s"]


def vocabulary(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def decode_token_ids(data):
    return np.frombuffer(data, TOKEN_ID_DTYPE).tolist()


def validate_and_unpack_sequences(pieces, sequence_length):
    """Return each sequence's token counts by source, asserting that there are no gaps and all but the last are full."""
    sequence_counts = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (
            piece.offset == sequence_counts[piece.sequence_id].total()
            and len(decode_token_ids(piece.ids)) == piece.length
        )
        sequence_counts[piece.sequence_id][piece.source] += piece.length
    *full, last = (
        sequence_counts[sequence_id] for sequence_id in range(len(sequence_counts))
    )
    assert (
        all(counts.total() == sequence_length for counts in full)
        and 0 < last.total() <= sequence_length
    )
    return [*full, last]


def test_deficit_round_robin_matches_token_by_token_simulation():
    lengths, weights = [40, 7, 300, 25], [8, 5, 2, 1]
    deficits = [Fraction(0)] * 4
    served_counts = [0] * 4
    history = [[0] * 4]
    while served_counts != lengths:
        for queue, weight in enumerate(weights):
            deficits[queue] += Fraction(weight, max(weights))
            if deficits[queue] >= 1 and served_counts[queue] < lengths[queue]:
                deficits[queue] -= 1
                served_counts[queue] += 1
                history.append(list(served_counts))
    actual = DeficitRoundRobin(lengths, weights).served(np.arange(len(history) + 5))
    assert actual.tolist() == history + [lengths] * 5


@pytest.mark.parametrize(
    "name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_encoder_matches_reference_tokenizer(spark, name, by_word):
    rng = random.Random(9)
    fragments = [*EDGE_CASE_FRAGMENTS, "<|endoftext|>", " Word", "J\u030c", *" .,?" * 3]
    alphabets = (fragments, [*fragments, *map(chr, range(0xA0, 0x100))])
    texts = ["".join(rng.choices(alphabets[i % 2], k=i % 25)) for i in range(6000)]
    encoder = TextEncoder(spark, vocabulary(name), 1)
    tokenizer = Tokenizer.from_file(vocabulary(name))
    assert encoder.by_word == by_word
    for batch in (pa.array(texts), pa.array(texts)[1000:]):
        encoded = encoder.encode(batch).to_pylist()
        assert [np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded] == [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
            for text in batch.to_pylist()
        ]


def test_packs_each_token_once_and_preserves_corpus_mixture_per_sequence(
    either_spark, make_table
):
    rng = random.Random(10)
    tokenizer = Tokenizer.from_file(vocabulary())
    rows = [
        (n, generate_text(rng.randrange(80), n), rng.choices("abc", [6, 3, 1])[0])
        for n in range(200)
    ]
    pieces = pack_documents(
        make_table("documents", rows, either_spark), vocabulary(), 1, 128
    ).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text, _ in rows
    }
    sequence_counts = validate_and_unpack_sequences(pieces, 128)
    totals = sum(sequence_counts, Counter())
    cumulative = Counter()
    for counts in sequence_counts[:-1]:
        cumulative += counts
        for source in "abc":
            share = totals[source] / totals.total()
            assert (
                abs(counts[source] - 128 * share) < 2
                and abs(cumulative[source] - cumulative.total() * share) < 2
            )


@pytest.mark.parametrize(
    "large_docs, mixture", [(0, None), (70, None), (70, {"large": 1})]
)
def test_sources_sharing_a_queue_are_proportional_in_each_sequence(
    make_table, large_docs, mixture
):
    tokenizer = Tokenizer.from_file(vocabulary())
    rows = [
        (n, generate_text(40, n), f"small {n % 80}" if n < 160 else "large")
        for n in range(160 + large_docs)
    ]
    rows.append((999, generate_text(2, 999), "tiny"))
    pieces = pack_documents(
        make_table("documents", rows), vocabulary(), 1, 1000, mixture
    ).collect()
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.sequence_id):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += decode_token_ids(piece.ids)
    assert tokens_by_doc == {
        n: [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for n, text, _ in rows
    }
    sequence_counts = validate_and_unpack_sequences(pieces, 1000)
    totals = sum(sequence_counts, Counter())
    targets = {
        source: 1000 * token_count / totals.total()
        for source, token_count in totals.items()
    }
    assert (
        max(
            abs(counts[source] - targets[source])
            for counts in sequence_counts[:-1]
            for source in targets
        )
        < 4
    )


def test_explicit_mixture_applies_until_a_source_is_exhausted(make_table):
    rows = [(n, "a " * 99, "books" if n < 6 else "web") for n in range(20)]
    mixture = {"books": 3, "web": 1, "absent": 5}
    pieces = pack_documents(
        make_table("documents", rows), vocabulary(), 1, 100, mixture
    ).collect()
    assert (
        validate_and_unpack_sequences(pieces, 100)
        == [{"books": 75, "web": 25}] * 8 + [{"web": 100}] * 12
    )


@pytest.mark.parametrize("extra_tokens, last_length", [(0, 8), (1, 1000)])
def test_assembles_padded_sequences_from_edge_case_rows_and_many_sources(
    make_table, extra_tokens, last_length
):
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, "x"),
        (3, "x y", "a"),
        (3, "x y", "a"),
    ]
    rows += [
        (4, "z " * (29_797 + extra_tokens), "b"),
        *((5, "", f"source {n}") for n in range(200)),
    ]
    pieces = pack_documents(
        with_conflicting_columns(make_table("documents", rows)), vocabulary(), 1, 1000
    )
    assert (
        sum(validate_and_unpack_sequences(pieces.collect(), 1000), Counter()).total()
        == 30_008 + extra_tokens
    )
    sequences = (
        assemble_sequences(pieces, 1000, pad_id=7).orderBy("sequence_id").collect()
    )
    assert [len(decode_token_ids(row.ids)) for row in sequences] == [1000] * 30 + [
        last_length
    ]
    counts = Counter(token for row in sequences for token in decode_token_ids(row.ids))
    assert (counts[1], counts[7]) == (len(rows), last_length - 8 - extra_tokens)


@pytest.mark.parametrize(
    "slots, size", [(1, 1 << 20), (16, 1 << 20), (1 << 16, 0), (1 << 16, 2000)]
)
def test_word_cache_limits_do_not_change_token_ids(spark, monkeypatch, slots, size):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", slots)
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", size)
    path = vocabulary("word_bpe_49k.json")
    encoder = TextEncoder(spark, path, 1)
    tokenizer = Tokenizer.from_file(path)
    for seed, text_type in enumerate([pa.string(), pa.large_string()] * 3):
        texts = [
            generate_text(30, seed),
            generate_text(30, seed - 1).replace(" ", "?! "),
            "",
            " ... 12. x.... ",
            "é" * 99,
        ]
        encoded = encoder.encode(pa.array(texts, text_type)).to_pylist()
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
        ]
        assert [
            np.frombuffer(ids, encoder.id_type).tolist() for ids in encoded
        ] == expected


def test_small_batches_limits_arrow_batch_size_and_restores_session_config(spark):
    def measure_batches(batches):
        return ({"rows": [len(batch)], "bytes": [batch.nbytes]} for batch in batches)

    texts = spark.range(3000, numPartitions=1).selectExpr(
        "repeat('word ', 1000) || id AS text"
    )
    original_limit = spark.conf.get(MAX_BATCH_BYTES_CONFIG)
    with small_batches(spark):
        batch_sizes = map_batches(
            texts, measure_batches, pa.schema({"rows": pa.int64(), "bytes": pa.int64()})
        ).collect()
    assert sum(batch.rows for batch in batch_sizes) == 3000
    assert max(batch.bytes for batch in batch_sizes) < 3 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_CONFIG) == original_limit
