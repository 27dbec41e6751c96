import random

import numpy as np
import pytest

from dialhouse.llm import toxicity
from dialhouse.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import to_multiset, collect_multiset

# Made-up insults.
TOXIC_WORDS = ["zorglub", "blatherk", "snarfle", "grubnik"]
NON_TOXIC_WORDS = generate_text(300, 1).split()
MODEL = ToxicityModel(["zorglub", "snar*"], np.array([9.0, 6.0]), background=0.01)


def test_model_trained_on_document_labels_locates_toxic_sentences(make_table):
    rng = random.Random(6)

    def make_sentence(*extra_words):
        return " ".join([*rng.choices(NON_TOXIC_WORDS, k=6), *extra_words, "é"]) + "."

    rows, toxic_sentences = [], {}
    for doc_id in range(600):
        sentences = [make_sentence() for _ in range(rng.randint(3, 30))]
        positions = (
            sorted(rng.sample(range(len(sentences)), rng.randint(1, 3)))
            if doc_id % 4 == 0
            else []
        )
        for position in positions:
            sentences[position] = make_sentence(
                rng.choice(TOXIC_WORDS) + rng.choice(["", "s", "ing"])
            )
        rows.append((doc_id, " ".join(sentences)))
        toxic_sentences[doc_id] = [sentences[position] for position in positions]
    rows.append((600, " ".join(make_sentence() for _ in range(20_000))))
    labels = make_table(
        "labels", [(doc_id, None, int(doc_id % 4 == 0)) for doc_id in range(400)]
    )
    docs = make_table("documents", rows)
    for row in score_toxicity(
        docs.filter("doc_id >= 400"), fit_toxicity_model(docs, labels)
    ).collect():
        flagged_sentences = [
            rows[row.doc_id][1][start : start + length]
            for start, length, _ in row.offending
        ]
        assert flagged_sentences == toxic_sentences.get(row.doc_id, []) and (
            row.score >= 0.5
        ) == bool(flagged_sentences)


@pytest.mark.parametrize("bound", [{"max_examples": 100}, {"max_occurrences": 1000}])
def test_training_sample_size_is_bounded(make_table, monkeypatch, bound):
    original_maximise = toxicity._maximise_likelihood
    sample_sizes = []

    def maximise_spy(bags, *args):
        sample_sizes.append(bags.num_rows)
        return original_maximise(bags, *args)

    monkeypatch.setattr(toxicity, "_maximise_likelihood", maximise_spy)
    docs = make_table(
        "documents", [(n, f"{n} " + "zorglub. " * 10 * (n % 2)) for n in range(1000)]
    )
    model = fit_toxicity_model(
        docs, make_table("labels", [(n, None, n % 2) for n in range(1000)]), **bound
    )
    assert 70 < sample_sizes[0] < 130 and drop_toxic(docs, model).count() == 500


def test_document_score_is_noisy_or_of_sentence_scores(make_table):
    docs = make_table("documents", [(1, "Fine. SNARFED, snarfed!\nA zorglub")])
    (row,) = score_toxicity(docs, MODEL).collect()
    (*first_span, first_score), (*second_span, second_score) = row.offending
    assert (first_span, second_span) == ([6, 17], [24, 9]) and (
        first_score,
        second_score,
    ) == pytest.approx((0.5, 0.95), abs=0.01)
    assert row.score == pytest.approx(
        1 - np.exp(-0.01) * (1 - first_score) * (1 - second_score)
    )


def test_scores_and_filters_edge_case_rows_preserving_schema(make_table):
    clean_rows = [(1, None), (2, ""), (None, "..."), (3, "fine"), (3, "fine")]
    docs = make_table(
        "documents",
        [*clean_rows, (3, "zorglub"), (None, "fine. " * 600_000 + "zorglub")],
    )
    filtered_df = drop_toxic(with_conflicting_columns(docs), MODEL)
    assert filtered_df.dtypes == with_conflicting_columns(
        docs
    ).dtypes and collect_multiset(filtered_df, "doc_id", "text") == to_multiset(
        clean_rows
    )
    assert (
        score_toxicity(with_conflicting_columns(docs), MODEL)
        .filter("score BETWEEN 0 AND 1")
        .count()
        == 7
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0, None), (None, 0, 1), (9, 0, 1)], [(1, 0, 0), (2, 0, 0)] * 2]
)
def test_drops_no_rows_without_toxic_training_examples(make_table, labels):
    docs = with_conflicting_columns(
        make_table("documents", [(1, None), (2, "zorglub"), (None, "x")])
    )
    model = fit_toxicity_model(
        docs, with_conflicting_columns(make_table("labels", labels))
    )
    assert model.terms == [] and drop_toxic(docs, model).count() == 3
