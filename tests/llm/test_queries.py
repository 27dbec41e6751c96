"""End-to-end tests of the queries and pipeline against reference SQL, brute force and held-out labels."""

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from dialhouse.llm import decontamination, queries, url_filter
from dialhouse.sources.scratch import materialize
from tests.llm.support import (
    generate_text,
    run_reference_sql,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, run_queries_concurrently

QUERIES = [
    corpus_pipeline.run,
    queries.near_duplicate_groups,
    queries.license_scan,
    queries.quality_scores,
    queries.url_verdicts,
    queries.deduplicated_lines,
    queries.benchmark_contamination,
    queries.toxicity_scores,
    queries.embedding_neighbours,
    queries.packed_pieces,
    queries.archive_round_trip,
]


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    futures = run_queries_concurrently(spark, QUERIES, sample_dir)
    return lambda query: futures[query].result().to_pylist()


def read_column_by_id(data_dir, table_name, column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist()))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.license_scan, "marker_phrases"),
        (queries.url_verdicts, "url_rules"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
        (queries.archive_round_trip, "archive_round_trip"),
    ],
)
def test_query_matches_reference_sql(result, sample_dir, query, statement):
    columns, expected = run_reference_sql(sample_dir, statement)
    assert to_multiset(
        [row[column] for column in columns] for row in result(query)
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.85),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, data_root, query, label, least
):
    labels = read_column_by_id(data_root / "sf0.1", "labels", label)
    scored = query(spark, str(data_root / "sf0.1")).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored
    )
    confusion_matrix = to_multiset(
        (labels.get(row.doc_id), row.predicted) for row in scored if row.held_out
    )
    assert confusion_matrix[1, 1] >= least * (
        confusion_matrix[1, 1] + max(confusion_matrix[1, 0], confusion_matrix[0, 1])
    )


def test_held_out_labels_are_excluded_from_training(spark, sample_dir):
    training_ids = {
        row.doc_id for row in queries.read_training_labels(spark, sample_dir).collect()
    }
    labels = read_column_by_id(sample_dir, "labels", "toxic")
    assert training_ids == {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5
    }


def test_flags_exactly_the_documents_sharing_a_benchmark_ngram(result, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *map(
            extract_ngrams, read_column_by_id(sample_dir, "benchmark", "text").values()
        )
    )
    texts = read_column_by_id(sample_dir, "documents", "text")
    flagged_ids = {
        row["doc_id"]
        for row in result(queries.benchmark_contamination)
        if row["contaminated"]
    }
    assert flagged_ids and flagged_ids == {
        doc_id
        for doc_id, text in texts.items()
        if extract_ngrams(text) & benchmark_ngrams
    }


def test_neighbours_reach_the_recall_target(result, sample_dir):
    vectors = read_column_by_id(sample_dir, "embeddings", "embedding")
    ids = np.array(list(vectors))
    points = np.array(list(vectors.values()))
    expected = {
        (query_id, vec_id)
        for query_id in ids[ids % 100 == 0]
        for vec_id in ids[
            np.argsort(np.linalg.norm(points - vectors[query_id], axis=1))[1:11]
        ]
    }
    actual = {
        (row["query_id"], row["vec_id"]) for row in result(queries.embedding_neighbours)
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_piece_checksums_match_reference_token_ids(result, sample_dir):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    texts = read_column_by_id(sample_dir, "documents", "text")
    packed_counts = defaultdict(int)
    encoded = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    tokens_by_doc = {
        doc_id: np.array([*encoding.ids, 1], "<u4")
        for doc_id, encoding in zip(texts, encoded)
    }
    for row in sorted(result(queries.packed_pieces), key=lambda row: row["start"]):
        token_ids, start = tokens_by_doc[row["doc_id"]], packed_counts[row["doc_id"]]
        assert (row["start"], row["doc_tokens"]) == (start, len(token_ids))
        assert row["ids_crc32"] == zlib.crc32(token_ids[start : start + row["length"]])
        packed_counts[row["doc_id"]] += row["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }


def test_empty_tables_give_empty_results(spark, empty_corpus):
    assert {
        future.result().num_rows
        for future in run_queries_concurrently(spark, QUERIES, empty_corpus).values()
    } == {0}


@pytest.mark.parametrize(
    "module, query",
    [
        (url_filter, queries.url_verdicts),
        (decontamination, queries.benchmark_contamination),
    ],
)
def test_plans_have_no_python_udfs_or_nested_loop_joins(
    spark, data_root, monkeypatch, module, query
):
    captured_dfs = []

    def materialize_spy(df, label):
        captured_dfs.append(df)
        return materialize(df, label)

    monkeypatch.setattr(module, "materialize", materialize_spy)
    captured_dfs.append(query(spark, str(data_root / "sf0.001")))
    for captured_df in captured_dfs:
        plan = captured_df._jdf.queryExecution().toString()
        assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_each_stage_removes_only_its_target_rows_and_keeps_edge_cases(spark, tmp_path):
    clean_rows = [(n, generate_text(80, n), "web") for n in range(40)]
    clean_rows += [
        (40, None),
        (41, ""),
        (None, generate_text(9, 41)),
        (42, generate_text(50_000, 42)),
    ]
    # "zorglub" is a made-up insult.
    toxic_rows = [(n, f"{generate_text(9, n)} zorglub.") for n in range(50, 70)]
    duplicate_rows = [
        (70, generate_text(80, 0)),
        (71, generate_text(80, 1) + " more"),
        clean_rows[2],
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            *clean_rows,
            *toxic_rows,
            *duplicate_rows,
            (72, f"{generate_text(9, 72)} {generate_text(20, 'item')}"),
        ],
        labels=[(n, 1, int(n >= 50)) for n in range(65)],
        benchmark=[(1, generate_text(20, "item"))],
    )
    docs = input_docs = with_conflicting_columns(
        queries.read_table(spark, data_dir, "documents")
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for (name, stage), removed_ids in zip(
        filter_stages, [range(50, 70), [70], [71, 2], [72]], strict=True
    ):
        previous_docs, docs = docs, materialize(stage(spark, docs, data_dir), name)
        assert (
            docs.dtypes == input_docs.dtypes and docs.exceptAll(previous_docs).isEmpty()
        )
        assert sorted(
            row.doc_id for row in previous_docs.exceptAll(docs).collect()
        ) == sorted(removed_ids)
    assert {row.doc_id for row in pack_stage(spark, docs, data_dir).collect()} == {
        row[0] for row in clean_rows
    }


def test_pipeline_keeps_most_documents_and_drops_toxic_and_duplicate_ones(
    result, sample_dir
):
    texts = read_column_by_id(sample_dir, "documents", "text")
    retained_ids = {row["doc_id"] for row in result(QUERIES[0])}
    toxic_ids = {
        row["doc_id"] for row in result(queries.toxicity_scores) if row["predicted"]
    }
    assert len(retained_ids) > 0.7 * len(texts) and not retained_ids & toxic_ids
    assert len({texts[doc_id] for doc_id in retained_ids}) == len(retained_ids)
